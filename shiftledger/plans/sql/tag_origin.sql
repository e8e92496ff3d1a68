SELECT layout, report_id, line_no, origen FROM report_lines
