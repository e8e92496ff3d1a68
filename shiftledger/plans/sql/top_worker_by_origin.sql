SELECT origen, list_position(['Enero', 'Febrero', 'Marzo'], origen) AS label_no, operador,
       sum(cantidad)::BIGINT AS piezas, count(*) AS registros
FROM top_worker_rows WHERE origen IN ('Enero', 'Febrero', 'Marzo') GROUP BY ALL
