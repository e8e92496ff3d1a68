SELECT origen, list_position(['Enero', 'Febrero', 'Marzo'], origen) AS label_no,
       sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros, avg(cantidad) AS promedio
FROM master_report WHERE origen IN ('Enero', 'Febrero', 'Marzo') GROUP BY ALL
