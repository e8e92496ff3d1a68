SELECT file_id, fecha, producto, cantidad, maquina, operador, origen FROM registered_lines
