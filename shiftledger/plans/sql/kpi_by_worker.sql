SELECT operador, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros, avg(cantidad) AS promedio
FROM master_report WHERE operador IS NOT NULL GROUP BY operador
