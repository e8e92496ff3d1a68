SELECT fecha, producto, cantidad, maquina, operador, count(*) AS source_count,
       string_agg(origen, ',' ORDER BY origen) AS origenes, cantidad * (count(*) - 1) AS surplus_piezas
FROM master_report GROUP BY fecha, producto, cantidad, maquina, operador HAVING count(*) > 1
