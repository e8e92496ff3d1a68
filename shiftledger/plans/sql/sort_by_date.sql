SELECT row_number() OVER (ORDER BY fecha, producto, cantidad, maquina, operador, origen) AS row_no, *
FROM master_report
