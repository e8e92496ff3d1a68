-- Every cell by record and column. Record 1 is the header; a cell that never closes is null.
WITH split AS (
    SELECT file_id, layout,
           if(layout = 'B',
              regexp_extract_all(text, '(?s)"([^"]|"")*$|("([^"]|"")*")?([^";\r\n][^;\r\n]*)?(;|\r\n|\r|\n)'),
              regexp_extract_all(text, '(?s)"([^"]|"")*$|("([^"]|"")*")?([^",\r\n][^,\r\n]*)?(,|\r\n|\r|\n)')
           ) AS tokens
    FROM file_texts
), tokens AS (
    SELECT file_id, layout, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM split
), lines AS (
    SELECT *,
           regexp_replace(token, '(\r\n|[\r\n,;])$', '') AS written,
           count(*) FILTER (token[-1] IN (chr(10), chr(13))) OVER (
               PARTITION BY file_id, layout ORDER BY token_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line_no
    FROM tokens
), filled AS (
    SELECT *, regexp_extract(written, '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'after']) AS quoted
    FROM lines
    QUALIFY count(*) OVER (PARTITION BY file_id, layout, line_no) > 1
         OR NOT regexp_full_match(written, '[ \t]*')
)
SELECT file_id, layout,
       dense_rank() OVER (PARTITION BY file_id, layout ORDER BY line_no) AS record_no,
       row_number() OVER (PARTITION BY file_id, layout, line_no ORDER BY token_no) AS column_no,
       CASE WHEN regexp_full_match(token, '"([^"]|"")*') THEN NULL
            WHEN written[1] = '"' THEN replace(quoted.inside, '""', '"') || quoted.after
            ELSE written END AS value
FROM filled
