SELECT operador, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros, avg(cantidad) AS promedio,
       count(*) FILTER (merged.outcome = 'inserted') AS new_registros,
       CASE new_registros WHEN registros THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END
           AS outcome
FROM merge_into_master AS merged WHERE operador IS NOT NULL GROUP BY operador
