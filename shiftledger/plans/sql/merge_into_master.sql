SELECT *, 'kept' AS outcome FROM (FROM master_history EXCEPT FROM master_report)
UNION ALL
SELECT *, 'matched' FROM (FROM master_history INTERSECT FROM master_report)
UNION ALL
SELECT *, 'inserted' FROM (FROM master_report EXCEPT FROM master_history)
