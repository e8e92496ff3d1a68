SELECT origen, operador, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros,
       (row_number() OVER (PARTITION BY origen ORDER BY total_piezas DESC, operador))::INTEGER AS place
FROM history WHERE operador IS NOT NULL GROUP BY origen, operador
QUALIFY place <= 10
