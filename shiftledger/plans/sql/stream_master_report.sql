SELECT * EXCLUDE (work_day, copies) FROM master_arrivals
