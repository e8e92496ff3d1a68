SELECT * FROM top_worker
LEFT JOIN (
    SELECT operador, maquina AS best_maquina, sum(cantidad)::BIGINT AS best_maquina_piezas
    FROM top_worker_rows WHERE maquina IS NOT NULL
    GROUP BY ALL ORDER BY best_maquina_piezas DESC, best_maquina LIMIT 1
) USING (operador)
