SELECT fecha, producto, cantidad, maquina, operador FROM report_lines
