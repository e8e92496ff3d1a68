SELECT maquina, operador, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros
FROM history WHERE maquina IS NOT NULL AND operador IS NOT NULL GROUP BY ALL
