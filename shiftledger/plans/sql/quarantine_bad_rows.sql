SELECT layout, report_id, received_at, line_no,
       work_day IS NULL AS bad_date, filled AS bad_quantity, cantidad < 0 AS negative_quantity,
       regexp_full_match(coalesce(producto, ''), '[\s\v\x85\pZ]*') AS no_product,
       regexp_full_match(coalesce(maquina, ''), '[\s\v\x85\pZ]*') AS no_machine,
       regexp_full_match(coalesce(operador, ''), '[\s\v\x85\pZ]*') AS no_worker
FROM report_lines
WHERE bad_date OR bad_quantity OR negative_quantity OR no_product OR no_machine OR no_worker
