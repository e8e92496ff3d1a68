-- The three report tables under the standard column names.
SELECT 'A' AS layout, report_id, line_no, received_at, source_label,
       fecha, producto, cantidad, NULL::VARCHAR AS rechazada, maquina, operador
FROM report_a
UNION ALL
SELECT 'B', report_id, line_no, received_at, source_label,
       dia_de_produccion, item, qty, NULL, machine_id, responsable
FROM report_b
UNION ALL
SELECT 'C', report_id, line_no, received_at, source_label,
       fecha, producto, cant_aprobada, cant_rechazada, maquina, operador
FROM report_c
