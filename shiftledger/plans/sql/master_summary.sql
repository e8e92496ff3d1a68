SELECT count(*) AS registros, min(fecha) AS first_fecha, max(fecha) AS last_fecha,
       count(DISTINCT producto) AS productos, count(DISTINCT maquina) AS maquinas,
       count(DISTINCT operador) AS operadores,
       coalesce(sum(cantidad), 0)::BIGINT AS total_piezas, avg(cantidad) AS promedio
FROM master_report
