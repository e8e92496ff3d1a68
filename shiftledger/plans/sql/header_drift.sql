WITH findings AS (
    SELECT file_id, layout, required AS column_name, if(column_no IS NULL, 'absent', 'renamed') AS drift
    FROM file_bindings WHERE own_column IS NULL
    UNION
    SELECT file_id, layout, value, 'extra'
    FROM file_cells
    ANTI JOIN (SELECT file_id, layout, bound_name AS value FROM file_bindings) USING (file_id, layout, value)
    WHERE record_no = 1
)
SELECT layout, column_name, drift,
       count(*) AS file_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM findings
JOIN expected_files USING (file_id, layout)
JOIN file_verdicts USING (file_id, layout)
JOIN inbox_files USING (file_id)
WHERE status IN ('ok', 'missing_column')
GROUP BY ALL
