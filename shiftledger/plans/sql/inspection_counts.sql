SELECT work_day, maquina, producto, operador,
       coalesce(approved, 0) AS aprobada, coalesce(rejected, 0) AS rechazada
FROM current_lines WHERE layout = 'C'
