SELECT origen, maquina, producto, sum(cantidad)::BIGINT AS total_piezas, count(*) AS registros,
       avg(cantidad) AS promedio, count(DISTINCT operador) AS operadores
FROM history
GROUP BY CUBE (origen, maquina, producto)
HAVING count(*) > 0
   AND (grouping(maquina) = 1 OR maquina IS NOT NULL)
   AND (grouping(producto) = 1 OR producto IS NOT NULL)
