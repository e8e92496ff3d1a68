WITH days AS (
    SELECT maquina, work_day,
           sum(aprobada + rechazada)::BIGINT AS inspected, sum(rechazada)::BIGINT AS rechazadas
    FROM inspection_counts
    WHERE maquina IS NOT NULL AND work_day IS NOT NULL
      AND aprobada >= 0 AND rechazada >= 0 AND aprobada + rechazada > 0
    GROUP BY ALL
)
SELECT *, rechazadas / inspected AS reject_rate,
       sum(rechazadas) OVER machine / sum(inspected) OVER machine AS machine_rate,
       machine_rate + 3 * sqrt(machine_rate * (1 - machine_rate) / inspected) AS upper_limit,
       reject_rate > upper_limit AS out_of_control
FROM days
WINDOW machine AS (PARTITION BY maquina)
