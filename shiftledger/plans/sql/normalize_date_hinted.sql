SELECT report_id, line_no, stored_fecha AS raw_value,
       coalesce(days[2]::VARCHAR, fecha) AS fecha_day_first,
       coalesce(days[3]::VARCHAR, fecha) AS fecha_month_first,
       fecha_day_first IS DISTINCT FROM fecha_month_first AS differs
FROM report_lines WHERE layout = 'B'
