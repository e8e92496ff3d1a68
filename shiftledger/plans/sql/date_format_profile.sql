WITH forms AS (
    SELECT layout, days[2] <> days[3] AS ambiguous,
           CASE WHEN raw_fecha IS NULL THEN 'missing'
                WHEN work_day IS NULL THEN 'unparsed'
                ELSE ['Y-M-D', 'D/M/Y', 'M/D/Y', 'D-M-Y', 'Y/M/D', 'D.M.Y'][list_position(days, work_day)]
           END AS date_form
    FROM report_lines
)
SELECT layout, date_form, count(*) AS rows_read,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY layout) AS share_pct,
       count(*) FILTER (ambiguous) AS ambiguous_rows
FROM forms GROUP BY layout, date_form
