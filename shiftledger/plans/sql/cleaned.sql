-- The rows of {rows} with every reading of their cells; stored_ and raw_ columns are uncleaned.
WITH present AS (
    SELECT * EXCLUDE (fecha, producto, cantidad, rechazada, maquina, operador),
           fecha AS stored_fecha, producto AS stored_producto,
           cantidad AS stored_cantidad, maquina AS stored_maquina,
           upper(source_label[1]) || lower(source_label[2:]) AS origen,
           if(fecha IN (FROM missing_markers), NULL, fecha) AS raw_fecha,
           if(producto IN (FROM missing_markers), NULL, producto) AS raw_producto,
           if(cantidad IN (FROM missing_markers), NULL, cantidad) AS raw_cantidad,
           if(rechazada IN (FROM missing_markers), NULL, rechazada) AS raw_rechazada,
           if(maquina IN (FROM missing_markers), NULL, maquina) AS raw_maquina,
           if(operador IN (FROM missing_markers), NULL, operador) AS operador
    FROM {rows}
), trimmed AS (
    SELECT *,
           regexp_replace(raw_fecha, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
           regexp_replace(raw_producto, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS p,
           regexp_replace(raw_maquina, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS m,
           regexp_replace(lower(raw_cantidad), '[a-záéíóúñ/\s\v\x85\pZ]', '', 'g') AS q,
           regexp_replace(raw_cantidad, '^[\s\v]+|[\s\v]+$', '', 'g') AS a,
           regexp_replace(raw_rechazada, '^[\s\v]+|[\s\v]+$', '', 'g') AS r
    FROM present
), readings AS (
    SELECT *,
           if(regexp_full_match(d, '\d{4}[-/]\d\d?[-/]\d\d?') AND d NOT LIKE '0000%', d, NULL) AS ymd,
           if(regexp_full_match(d, '\d\d?[-/.]\d\d?[-/.]\d{4}') AND d NOT LIKE '%0000', d, NULL) AS dmy,
           [
               try_strptime(ymd, '%Y-%m-%d'), try_strptime(dmy, '%d/%m/%Y'),
               try_strptime(dmy, '%m/%d/%Y'), try_strptime(dmy, '%d-%m-%Y'),
               try_strptime(ymd, '%Y/%m/%d'), try_strptime(dmy, '%d.%m.%Y')
           ]::DATE[] AS days,
           if(regexp_full_match(q, '[+-]?(\d+\.?\d*|\.\d+)'),
              TRY_CAST(trunc(TRY_CAST(q AS DOUBLE)) AS BIGINT), NULL) AS pieces,
           if(regexp_full_match(a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              TRY_CAST(trunc(TRY_CAST(a AS DOUBLE)) AS BIGINT), NULL) AS approved,
           if(regexp_full_match(r, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              TRY_CAST(trunc(TRY_CAST(r AS DOUBLE)) AS BIGINT), NULL) AS rejected,
           list_transform(
               regexp_extract_all(replace(p, '"', ''), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
               lambda run: upper(run[1]) || lower(run[2:])
           ) AS runs
    FROM trimmed
)
SELECT * EXCLUDE (d, p, m, q, a, r, ymd, dmy, runs),
       list_filter(days, lambda day: day IS NOT NULL)[1] AS work_day,
       coalesce(work_day::VARCHAR, d) AS fecha,
       if(p IS NULL, NULL,
          replace(replace(array_to_string([''] || runs, ''), ' De ', ' de '), ' Del ', ' del ')
       ) AS producto,
       coalesce(if(layout = 'C',
                   TRY_CAST(coalesce(approved, 0)::HUGEINT - coalesce(rejected, 0) AS BIGINT),
                   pieces), 0) AS cantidad,
       if(layout = 'C', approved IS NULL OR rejected IS NULL, pieces IS NULL) AS filled,
       regexp_replace(
           regexp_replace(m, '(\P{Nd})[\s\v\x85\pZ]+(\p{Nd})', '\1-\2', 'g'),
           '([\pL\pN_])[\s\v\x85\pZ]+([A-Z])$', '\1-\2'
       ) AS maquina
FROM readings
