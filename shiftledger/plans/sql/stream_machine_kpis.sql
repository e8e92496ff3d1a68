SELECT maquina, total_piezas, registros, promedio FROM kpi_by_machine
