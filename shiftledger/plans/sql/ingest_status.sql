SELECT file_id, file_name,
       CASE WHEN file_id NOT IN (SELECT file_id FROM inbox_files) THEN 'missing'
            ELSE coalesce(status, 'unknown_layout') END AS status,
       rows_read
FROM expected_files LEFT JOIN file_verdicts USING (file_id, layout)
