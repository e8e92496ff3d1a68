WITH spellings AS (
    SELECT maquina, regexp_replace(lower(maquina), '[^\pL\p{Nd}]', '', 'g') AS folded,
           count(*) AS registros, sum(cantidad)::BIGINT AS total_piezas
    FROM history GROUP BY maquina
)
SELECT *, first(maquina) OVER (PARTITION BY folded ORDER BY registros DESC, maquina) AS preferred,
       (sum(total_piezas) OVER (PARTITION BY folded))::BIGINT AS group_piezas
FROM spellings WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
