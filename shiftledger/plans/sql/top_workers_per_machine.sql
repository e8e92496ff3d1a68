SELECT *, total_piezas / registros AS promedio,
       (row_number() OVER (PARTITION BY maquina ORDER BY total_piezas DESC, operador))::INTEGER AS place,
       100 * total_piezas::DOUBLE / nullif(sum(total_piezas) OVER (PARTITION BY maquina), 0) AS share_pct
FROM worker_machine_totals
QUALIFY place <= 3
