SELECT coalesce(work_day::VARCHAR, 'undated')[:7] AS work_month, count(*) AS registros,
       sum(cantidad)::BIGINT AS total_piezas, min(work_day) AS first_day, max(work_day) AS last_day
FROM (
    SELECT fecha, producto, cantidad, maquina, operador, origen, work_day FROM history
    UNION
    SELECT fecha, producto, cantidad, maquina, operador, origen, work_day FROM master_arrivals
)
GROUP BY work_month
