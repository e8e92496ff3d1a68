WITH totals AS (
    SELECT producto, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros,
           avg(cantidad) AS promedio, count(DISTINCT maquina) AS maquinas
    FROM master_report WHERE producto IS NOT NULL GROUP BY producto
)
SELECT *, row_number() OVER ranked AS place,
       100 * total_piezas::DOUBLE / nullif(sum(total_piezas) OVER (), 0) AS share_pct,
       100 * sum(total_piezas) OVER ranked / nullif(sum(total_piezas) OVER (), 0) AS cumulative_pct
FROM totals
WINDOW ranked AS (ORDER BY total_piezas DESC, producto)
