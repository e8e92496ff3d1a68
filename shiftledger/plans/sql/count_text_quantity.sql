SELECT count(*) AS text_quantities
FROM report_lines WHERE layout = 'B' AND regexp_matches(raw_cantidad, '[a-zA-Z]')
