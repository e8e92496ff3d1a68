SELECT origen, maquina, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros
FROM current_lines WHERE maquina IS NOT NULL GROUP BY ALL
