SELECT layout, report_id, line_no, stored_producto AS raw_value, producto FROM report_lines
