WITH best AS (
    SELECT operador, count(*) OVER (PARTITION BY operador) AS maquinas,
           maquina AS best_maquina, total_piezas AS best_maquina_piezas
    FROM worker_machine_totals
    QUALIFY row_number() OVER (PARTITION BY operador ORDER BY total_piezas DESC, maquina) = 1
)
SELECT operador, sum(cantidad)::BIGINT AS total_piezas, coalesce(maquinas, 0) AS maquinas,
       best_maquina, best_maquina_piezas
FROM history LEFT JOIN best USING (operador)
WHERE operador IS NOT NULL GROUP BY ALL
