SELECT DISTINCT fecha, producto, cantidad, maquina, operador, origen
FROM file_lines JOIN detect_file_layout USING (file_id, layout)
