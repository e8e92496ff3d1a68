-- The master, with how often and when each row came.
SELECT fecha, producto, cantidad, maquina, operador, origen, work_day, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM report_lines GROUP BY ALL
