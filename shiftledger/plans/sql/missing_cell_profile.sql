WITH cells AS (
    SELECT layout,
           unnest(['fecha', 'producto', 'cantidad', 'rechazada', 'maquina', 'operador']) AS field,
           unnest([fecha, producto, cantidad, rechazada, maquina, operador]) AS value, line_no
    FROM stored_cells
)
SELECT layout, replace(lower(required), ' ', '_') AS column_name, count(line_no) AS rows_read,
       count(line_no) FILTER (coalesce(value, '') = '') AS null_cells,
       count(*) FILTER (value <> '' AND value IN (FROM missing_markers)) AS marker_cells,
       count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]+')) AS blank_cells,
       count(*) FILTER (regexp_matches(value, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$')) - blank_cells
           AS padded_cells,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM layout_headers LEFT JOIN cells USING (layout, field)
GROUP BY layout, required
