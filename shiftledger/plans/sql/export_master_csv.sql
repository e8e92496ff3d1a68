SELECT array_to_string(list_transform(
           [fecha, producto, cantidad::VARCHAR, maquina, operador, origen],
           lambda value: CASE WHEN regexp_matches(value, '[,"\r\n]')
                              THEN '"' || replace(value, '"', '""') || '"'
                              ELSE coalesce(value, '') END
       ), ',') AS csv_record
FROM master_report
