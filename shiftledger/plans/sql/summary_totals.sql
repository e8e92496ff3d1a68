SELECT registros, total_piezas, promedio FROM master_summary
