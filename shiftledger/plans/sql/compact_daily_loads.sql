SELECT if(load_day < DATE '2026-04-01', 'month', 'load') AS kind,
       if(load_day < DATE '2026-04-01', work_month, load_day::VARCHAR) AS segment,
       count(DISTINCT load_day) AS loads, count(*) AS registros,
       sum(cantidad)::BIGINT AS total_piezas
FROM (
    SELECT cantidad, first_received_at::DATE AS load_day,
           coalesce(work_day::VARCHAR, 'undated')[:7] AS work_month
    FROM master_arrivals
)
GROUP BY kind, segment
