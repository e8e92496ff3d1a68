SELECT report_id, line_no,
       coalesce(approved, 0) AS aprobada, coalesce(rejected, 0) AS rechazada, cantidad
FROM report_lines WHERE layout = 'C'
