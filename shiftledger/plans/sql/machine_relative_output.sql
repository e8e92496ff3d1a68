SELECT maquina, total_piezas, relative_output FROM kpi_by_machine
