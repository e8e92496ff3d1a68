WITH measured AS (
    SELECT * EXCLUDE (work_day), count(*) OVER (PARTITION BY maquina) AS n,
           row_number() OVER (PARTITION BY maquina ORDER BY cantidad) AS position
    FROM history WHERE maquina IS NOT NULL AND cantidad <> 0
)
SELECT * EXCLUDE (n, position),
       min(cantidad) FILTER (position = (n + 3) // 4) OVER (PARTITION BY maquina) AS q1,
       min(cantidad) FILTER (position = (3 * n + 3) // 4) OVER (PARTITION BY maquina) AS q3,
       if(cantidad > q3, 'high', 'low') AS side
FROM measured
QUALIFY cantidad NOT BETWEEN q1 - 3 * (q3::HUGEINT - q1) AND q3 + 3 * (q3::HUGEINT - q1)
