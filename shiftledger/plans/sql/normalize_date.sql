SELECT layout, report_id, line_no, stored_fecha AS raw_value, fecha FROM report_lines
