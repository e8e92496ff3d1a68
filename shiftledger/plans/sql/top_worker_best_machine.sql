SELECT best_maquina, best_maquina_piezas FROM top_worker_profile
