-- The rows and consultations of each table that a full refresh stores.
-- reads: discharge_and_invoice, consult_and_order, consultation_claims
-- reads: fraud_flagging, master_table, clean_diagnosis_codes
WITH stored AS (
    SELECT 'discharge_and_invoice' AS table_name, list(consultation_id) AS ids
    FROM discharge_and_invoice
    UNION ALL SELECT 'consult_and_order', list(consultation_id) FROM consult_and_order
    UNION ALL SELECT 'consultation_claims', list(consultation_id) FROM consultation_claims
    UNION ALL SELECT 'fraud_flagging', list(consultation_id) FROM fraud_flagging
    UNION ALL SELECT 'master_table', list(consultation_id) FROM master_table
    UNION ALL SELECT 'clean_diagnosis_codes', list(consultation_id) FROM clean_diagnosis_codes
)
SELECT table_name, coalesce(len(ids), 0) AS row_count,
    coalesce(len(list_distinct(ids)), 0) AS consultations,
    coalesce(len(ids) - list_count(ids), 0) AS null_id_rows
FROM stored
