WITH RECURSIVE regulars AS (
    SELECT maquina, operador FROM worker_machine_totals
    QUALIFY registros >= 5 AND 5 * registros >= sum(registros) OVER (PARTITION BY operador)
), reached AS (
    SELECT maquina, maquina AS other FROM worker_machine_totals
    UNION
    SELECT reached.maquina, there.maquina
    FROM reached
    JOIN regulars AS here ON here.maquina = reached.other
    JOIN regulars AS there ON there.operador = here.operador
)
SELECT reached.maquina, min(other) AS group_name,
       count(DISTINCT other) AS group_maquinas, count(DISTINCT operador) AS group_operadores
FROM reached LEFT JOIN regulars ON regulars.maquina = other
GROUP BY reached.maquina
