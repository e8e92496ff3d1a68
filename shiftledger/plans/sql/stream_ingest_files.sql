SELECT * FROM consolidate_report_files
