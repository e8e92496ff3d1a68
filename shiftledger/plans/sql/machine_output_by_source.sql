SELECT maquina,
       (sum(cantidad) FILTER (origen = 'Enero'))::BIGINT AS enero,
       (sum(cantidad) FILTER (origen = 'Febrero'))::BIGINT AS febrero,
       (sum(cantidad) FILTER (origen = 'Marzo'))::BIGINT AS marzo,
       (sum(cantidad) FILTER (origen NOT IN ('Enero', 'Febrero', 'Marzo')))::BIGINT AS otros,
       sum(cantidad)::BIGINT AS total_piezas,
       if(enero > 0, 100 * (febrero - enero) / enero, NULL) AS febrero_change_pct,
       if(febrero > 0, 100 * (marzo - febrero) / febrero, NULL) AS marzo_change_pct
FROM master_report WHERE maquina IS NOT NULL GROUP BY maquina
