SELECT * FROM master_report WHERE origen <> 'Febrero'
UNION
SELECT fecha, producto, cantidad, maquina, operador, origen FROM current_lines WHERE origen = 'Febrero'
