SELECT productos, maquinas, operadores FROM master_summary
