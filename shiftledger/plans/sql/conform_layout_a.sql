SELECT file_id, fecha, producto, cantidad, maquina, operador FROM registered_lines WHERE layout = 'A'
