WITH files AS (
    SELECT upper(source_label[1]) || lower(source_label[2:]) AS origen,
           count(*) AS files_loaded, sum(rows_read)::BIGINT AS rows_read
    FROM ingest_status JOIN expected_files USING (file_id)
    WHERE status = 'ok' GROUP BY ALL
), sources AS (
    SELECT *,
           (SELECT count(*) FROM ingest_sources AS s WHERE s.origen = files.origen) AS rows_kept,
           (SELECT count(*) FROM consolidate_report_files AS m WHERE m.origen = files.origen)
               AS master_rows
    FROM files
)
SELECT *, if(rows_kept = rows_read, 'OK', printf('%+d', rows_kept - rows_read)) AS status FROM sources
UNION ALL
SELECT 'TOTAL', coalesce(sum(COLUMNS(* EXCLUDE (origen))), 0)::BIGINT, NULL FROM sources
