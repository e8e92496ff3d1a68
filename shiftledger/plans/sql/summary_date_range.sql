SELECT first_fecha, last_fecha FROM master_summary
