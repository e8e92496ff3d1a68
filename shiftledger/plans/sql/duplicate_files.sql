SELECT file_id, received_at,
       first(file_id) OVER (PARTITION BY file_bytes ORDER BY received_at, file_id) AS original_id
FROM inbox_files WHERE octet_length(file_bytes) > 0
QUALIFY file_id <> original_id
