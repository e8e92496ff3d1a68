SELECT report_id, line_no, fecha, producto, cantidad, maquina, operador
FROM stored_cells WHERE layout = 'B'
