-- The distinct rows of the stored master, with their date if it is a real one.
SELECT DISTINCT *,
       if(regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha NOT LIKE '0000%',
          TRY_CAST(fecha AS DATE), NULL) AS work_day
FROM master_history
