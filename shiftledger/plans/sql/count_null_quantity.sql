SELECT count(*) AS null_quantities FROM report_lines WHERE layout = 'A' AND raw_cantidad IS NULL
