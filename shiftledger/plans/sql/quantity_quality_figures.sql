SELECT layout, origen, count(*) AS rows_read,
       count(*) FILTER (raw_cantidad IS NULL) AS null_quantities,
       count(*) FILTER (regexp_matches(raw_cantidad, '[a-zA-Z]')) AS text_quantities,
       if(layout = 'C', coalesce(sum(rejected), 0), NULL)::BIGINT AS rejected_pieces
FROM report_lines GROUP BY layout, origen
