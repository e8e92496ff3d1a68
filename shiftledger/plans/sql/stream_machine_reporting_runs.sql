WITH gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY maquina ORDER BY received_at)
                            + INTERVAL 48 HOURS AS follows_silence
    FROM (SELECT DISTINCT maquina, received_at FROM report_lines WHERE maquina IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY maquina ORDER BY received_at) AS run_no
    FROM gaps
)
SELECT maquina, min(received_at) AS run_start, max(received_at) AS run_end, count(*) AS arrivals
FROM numbered GROUP BY maquina, run_no
