SELECT maquina, work_day, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros
FROM history WHERE maquina IS NOT NULL AND work_day IS NOT NULL GROUP BY ALL
