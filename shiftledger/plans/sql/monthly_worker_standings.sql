WITH places AS (
    SELECT (work_day::VARCHAR)[:7] AS work_month, 12 * year(work_day) + month(work_day) AS month_no,
           operador, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros,
           row_number() OVER (PARTITION BY work_month ORDER BY total_piezas DESC, operador) AS place
    FROM history WHERE operador IS NOT NULL AND work_day IS NOT NULL
    GROUP BY work_month, month_no, operador
)
SELECT * EXCLUDE (month_no), previous_place - place AS places_gained
FROM places
LEFT JOIN (SELECT month_no + 1 AS month_no, operador, place AS previous_place FROM places)
    USING (month_no, operador)
