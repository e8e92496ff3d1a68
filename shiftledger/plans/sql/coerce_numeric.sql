SELECT layout, report_id, line_no, stored_cantidad AS raw_value, coalesce(approved, 0) AS aprobada
FROM report_lines WHERE layout = 'C'
