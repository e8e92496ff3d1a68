SELECT file_id,
       min(layout) FILTER (status = 'ok') AS layout,
       arg_min(rows_read, layout) FILTER (status = 'ok') AS rows_read
FROM file_verdicts GROUP BY file_id
