SELECT *, sum(total_piezas) OVER (so_far RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS mean_7_days,
       (sum(total_piezas) OVER so_far)::BIGINT AS running_piezas
FROM machine_days
WINDOW so_far AS (PARTITION BY maquina ORDER BY work_day)
