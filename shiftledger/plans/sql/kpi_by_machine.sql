WITH totals AS (
    SELECT maquina, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros, avg(cantidad) AS promedio
    FROM master_report WHERE maquina IS NOT NULL GROUP BY maquina
)
SELECT *, row_number() OVER (ORDER BY total_piezas DESC, maquina) AS place,
       (sum(total_piezas) OVER ())::BIGINT AS grand_total,
       100 * total_piezas::DOUBLE / nullif(sum(total_piezas) OVER (), 0) AS share_pct,
       trunc(total_piezas / nullif(max(total_piezas) OVER (), 0) * 30)::BIGINT AS relative_output
FROM totals
