-- The lines of each report's latest delivery, each once.
SELECT DISTINCT *
FROM report_lines
QUALIFY received_at = max(received_at) OVER (PARTITION BY layout, report_id)
