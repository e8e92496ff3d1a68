-- The status of every inbox file under every layout.
WITH shapes AS (
    SELECT file_id, layout, max(record_no) - 1 AS records,
           bool_or(value IS NULL) OR max(column_no) > max(column_no) FILTER (record_no = 1) AS malformed
    FROM file_cells GROUP BY ALL
), lacking AS (
    SELECT file_id, layout, bool_or(column_no IS NULL) AS lacks_column FROM file_bindings GROUP BY ALL
)
SELECT file_id, layout,
       CASE WHEN text IS NULL THEN 'bad_encoding'
            WHEN records IS NULL THEN 'empty'
            WHEN malformed THEN 'malformed'
            WHEN lacks_column THEN 'missing_column'
            ELSE 'ok' END AS status,
       if(status = 'ok', records, NULL) AS rows_read
FROM file_texts LEFT JOIN shapes USING (file_id, layout) LEFT JOIN lacking USING (file_id, layout)
