SELECT * FROM master_report WHERE operador IN (SELECT operador FROM top_worker)
