SELECT DISTINCT fecha, producto, cantidad, maquina, operador, origen FROM report_lines
