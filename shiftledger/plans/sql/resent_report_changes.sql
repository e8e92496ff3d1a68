WITH lines AS (
    SELECT DISTINCT layout, report_id, received_at, line_no, cantidad,
           [fecha, producto, cantidad::VARCHAR, maquina, operador] AS content,
           dense_rank() OVER (PARTITION BY layout, report_id ORDER BY received_at) AS delivery_no
    FROM report_lines
), resends AS (
    SELECT *, lag(received_at) OVER (PARTITION BY layout, report_id ORDER BY received_at) AS previous_at
    FROM (SELECT DISTINCT layout, report_id, received_at, delivery_no FROM lines)
    QUALIFY previous_at IS NOT NULL
)
SELECT layout, report_id, resends.received_at, previous_at,
       count(*) FILTER (earlier.content IS NULL) AS lines_added,
       count(*) FILTER (later.content IS NULL) AS lines_removed,
       count(later.cantidad + earlier.cantidad)
           FILTER (later.content IS DISTINCT FROM earlier.content) AS lines_changed,
       count(*) FILTER (later.content IS NOT DISTINCT FROM earlier.content) AS lines_same,
       sum(coalesce(later.cantidad, 0) - coalesce(earlier.cantidad, 0))::BIGINT AS piezas_change
FROM lines AS later
FULL JOIN (SELECT * REPLACE (delivery_no + 1 AS delivery_no) FROM lines) AS earlier
    USING (layout, report_id, delivery_no, line_no)
JOIN resends USING (layout, report_id, delivery_no)
GROUP BY ALL
