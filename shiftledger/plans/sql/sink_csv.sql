SELECT nullif(fecha, '') AS fecha, nullif(producto, '') AS producto, cantidad,
       nullif(maquina, '') AS maquina, nullif(operador, '') AS operador, nullif(origen, '') AS origen
FROM master_report
