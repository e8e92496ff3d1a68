SELECT origen, sum(copies)::BIGINT AS rows_read, count(*) AS master_rows,
       rows_read - master_rows AS duplicates, count(*) FILTER (copies > 1) AS repeated_records,
       max(copies) AS max_copies, (sum(copies * cantidad) - sum(cantidad))::BIGINT AS surplus_piezas
FROM master_arrivals GROUP BY origen
