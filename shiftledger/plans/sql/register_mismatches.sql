SELECT file_id, expected.file_name AS registered_name, expected.layout AS registered_layout,
       arrived.file_name AS arrived_name, arrived.layout AS detected_layout,
       CASE WHEN arrived_name IS NULL THEN 'never_arrived'
            WHEN registered_name IS NULL THEN 'unregistered'
            WHEN detected_layout <> registered_layout THEN 'other_layout'
            WHEN arrived_name <> registered_name THEN 'other_name' END AS finding
FROM expected_files AS expected
FULL JOIN (SELECT * FROM inbox_files JOIN detect_file_layout USING (file_id)) AS arrived USING (file_id)
WHERE finding IS NOT NULL
