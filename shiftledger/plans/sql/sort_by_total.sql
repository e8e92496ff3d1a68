SELECT place, maquina, total_piezas FROM kpi_by_machine
