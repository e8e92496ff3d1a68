SELECT file_id, raw_fecha AS fecha, raw_producto AS producto, raw_cantidad AS cantidad,
       raw_rechazada AS rechazada, raw_maquina AS maquina, operador
FROM registered_lines
