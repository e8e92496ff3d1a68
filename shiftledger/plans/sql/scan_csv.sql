SELECT * EXCLUDE (rechazada) FROM scan_report_files
WHERE file_id IN (SELECT file_id FROM expected_files WHERE layout = 'A')
