-- The rows of the source tables from which patients are erased.
SELECT 'consultation' AS table_name, count(*) AS row_count FROM consultation
UNION ALL SELECT 'discharge', count(*) FROM discharge
UNION ALL SELECT 'invoice_line', count(*) FROM invoice_line
UNION ALL SELECT 'consult_order_map', count(*) FROM consult_order_map
UNION ALL SELECT 'prescription', count(*) FROM prescription
