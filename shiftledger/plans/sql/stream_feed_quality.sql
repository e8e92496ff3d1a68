SELECT layout, time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(hours_back) AS period_start,
       count(*) AS rows_read, count(*) FILTER (raw_cantidad IS NULL) AS null_quantities,
       count(*) FILTER (regexp_matches(raw_cantidad, '[a-zA-Z]')) AS text_quantities,
       count(*) FILTER (work_day IS NULL) AS bad_dates,
       count(*) FILTER (maquina IS NULL OR operador IS NULL) AS unnamed_rows
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM report_lines)
GROUP BY ALL
