SELECT layout, report_id, line_no, received_at, fecha, producto, cantidad, maquina, operador, origen
FROM current_lines
