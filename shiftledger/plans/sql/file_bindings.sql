-- The column that holds each field of each file, or null if its header lacks the field.
SELECT file_id, layout, field, required,
       min(column_no) FILTER (value = required) AS own_column,
       coalesce(own_column, min(column_no) FILTER (value = stand_in)) AS column_no,
       if(own_column IS NULL, stand_in, required) AS bound_name
FROM file_cells JOIN layout_headers USING (layout)
WHERE record_no = 1
GROUP BY file_id, layout, field, required, stand_in
