SELECT file_id, if(received_at < TIMESTAMP '2026-02-15', 1, 2) AS load_no, status,
       count(cantidad) AS rows_stored, coalesce(sum(cantidad), 0)::BIGINT AS piezas_stored
FROM inbox_files JOIN ingest_status USING (file_id) LEFT JOIN ingest_sources USING (file_id)
GROUP BY ALL
