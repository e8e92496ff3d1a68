SELECT (SELECT count(*) FROM expected_files) AS files_expected,
       (SELECT count(*) FROM ingest_status WHERE status <> 'ok') AS files_failed,
       count(*) AS rows_read,
       count(*) FILTER (layout = 'A' AND raw_cantidad IS NULL) AS null_quantities,
       count(*) FILTER (layout = 'B' AND regexp_matches(raw_cantidad, '[a-zA-Z]')) AS text_quantities,
       coalesce(sum(rejected), 0)::BIGINT AS rejected_pieces,
       (SELECT count(*) FROM consolidate_report_files) AS master_rows,
       count(*) - (SELECT count(*) FROM consolidate_report_files) AS duplicates_removed,
       (SELECT coalesce(sum(cantidad), 0)::BIGINT FROM consolidate_report_files) AS total_piezas,
       (SELECT maquina FROM consolidate_report_files WHERE maquina IS NOT NULL
        GROUP BY maquina ORDER BY sum(cantidad) DESC, maquina LIMIT 1) AS top_maquina,
       (SELECT operador FROM consolidate_report_files WHERE operador IS NOT NULL
        GROUP BY operador ORDER BY sum(cantidad) DESC, operador LIMIT 1) AS top_operador
FROM registered_lines
