SELECT maquina, lag(work_day) OVER (PARTITION BY maquina ORDER BY work_day) + 1 AS first_idle_day,
       work_day - 1 AS last_idle_day, (work_day - first_idle_day)::INTEGER AS idle_days
FROM machine_days
QUALIFY idle_days >= 3
