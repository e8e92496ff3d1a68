-- The records of every file under each layout that accepts it.
SELECT file_id, cells.layout, source_label, expected_files.layout AS registered_layout,
       min(value) FILTER (field = 'fecha') AS fecha,
       min(value) FILTER (field = 'producto') AS producto,
       min(value) FILTER (field = 'cantidad') AS cantidad,
       min(value) FILTER (field = 'rechazada') AS rechazada,
       min(value) FILTER (field = 'maquina') AS maquina,
       min(value) FILTER (field = 'operador') AS operador
FROM (
    SELECT * FROM file_cells
    JOIN file_verdicts USING (file_id, layout)
    LEFT JOIN file_bindings USING (file_id, layout, column_no)
) AS cells
LEFT JOIN expected_files USING (file_id)
WHERE status = 'ok' AND record_no > 1
GROUP BY file_id, cells.layout, source_label, registered_layout, record_no
