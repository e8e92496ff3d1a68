SELECT maquina, total_piezas, share_pct FROM kpi_by_machine
