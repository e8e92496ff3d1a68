SELECT DISTINCT * FROM master_history
