SELECT coalesce(sum(cantidad), 0)::BIGINT AS grand_total FROM master_report WHERE maquina IS NOT NULL
