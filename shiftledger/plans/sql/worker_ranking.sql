SELECT *, row_number() OVER (ORDER BY total_piezas DESC, operador) AS place FROM kpi_by_worker
