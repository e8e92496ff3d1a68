SELECT dimension, member, count(*) AS registros,
       sum(aprobada)::BIGINT AS aprobadas, sum(rechazada)::BIGINT AS rechazadas,
       if(aprobadas + rechazadas > 0, 100 * rechazadas / (aprobadas + rechazadas), NULL) AS reject_pct
FROM (
    SELECT unnest(['maquina', 'producto', 'operador', 'total']) AS dimension,
           unnest([maquina, producto, operador, 'total']) AS member, aprobada, rechazada
    FROM inspection_counts
)
WHERE member IS NOT NULL GROUP BY dimension, member
