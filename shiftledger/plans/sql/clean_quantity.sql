SELECT layout, report_id, line_no, stored_cantidad AS raw_value, cantidad
FROM report_lines WHERE layout <> 'C'
