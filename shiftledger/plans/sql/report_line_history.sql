-- In an unbroken run, a delivery's number and its number among those with equal values rise together.
WITH sent AS (
    SELECT DISTINCT layout, report_id, line_no, received_at,
           fecha, producto, cantidad, maquina, operador, origen,
           dense_rank() OVER (PARTITION BY layout, report_id ORDER BY received_at) AS delivery
    FROM report_lines
), runs AS (
    SELECT * EXCLUDE (received_at, delivery), min(received_at) AS valid_from,
           max(delivery) + 1 AS ending
    FROM (
        SELECT *, delivery - row_number() OVER (
            PARTITION BY layout, report_id, line_no,
                         fecha, producto, cantidad, maquina, operador, origen
            ORDER BY delivery) AS run
        FROM sent
    )
    GROUP BY ALL
), endings AS (
    SELECT layout, report_id, delivery AS ending, received_at AS valid_to, list(line_no) AS held
    FROM sent GROUP BY ALL
)
SELECT layout, report_id, line_no,
       row_number() OVER (PARTITION BY layout, report_id, line_no ORDER BY valid_from)::INT
           AS version_no,
       valid_from, valid_to,
       CASE list_contains(held, line_no) WHEN true THEN 'changed' WHEN false THEN 'withdrawn' END
           AS ended_by,
       fecha, producto, cantidad, maquina, operador, origen
FROM runs LEFT JOIN endings USING (layout, report_id, ending)
