-- The fixed part of the forecast: each day's real output, and the mean of the four weeks before.
WITH active AS (
    SELECT maquina, sum(total_piezas) / 28 AS baseline
    FROM machine_days WHERE work_day BETWEEN DATE '2025-11-10' AND DATE '2025-12-07' GROUP BY maquina
)
SELECT maquina, work_day, coalesce(total_piezas, 0) AS actual, baseline
FROM (SELECT *, DATE '2025-12-08' + unnest(range(14))::INTEGER AS work_day FROM active)
LEFT JOIN machine_days USING (maquina, work_day)
