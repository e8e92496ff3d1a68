WITH delays AS (
    SELECT origen, (first_received_at::DATE - work_day)::INTEGER AS delay,
           row_number() OVER (PARTITION BY origen ORDER BY delay) AS position,
           count(*) OVER (PARTITION BY origen) AS n
    FROM master_arrivals WHERE work_day IS NOT NULL
)
SELECT origen, count(*) AS registros,
       count(*) FILTER (delay > 1) AS late_registros, count(*) FILTER (delay < 0) AS future_registros,
       min(delay) FILTER (position = (n + 1) // 2) AS median_days,
       min(delay) FILTER (position = (95 * n + 99) // 100) AS p95_days, max(delay) AS max_days
FROM delays GROUP BY origen
