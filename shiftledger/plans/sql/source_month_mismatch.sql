SELECT origen, coalesce(work_day::VARCHAR, 'undated')[:7] AS work_month,
       count(*) AS registros, sum(cantidad)::BIGINT AS total_piezas,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY origen) AS share_pct,
       month(min(work_day)) <> list_position([
           'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio',
           'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'
       ], origen) AS mismatch
FROM master_arrivals GROUP BY origen, work_month
