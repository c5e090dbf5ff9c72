-- One row per token of each reconciled row's diagnosis list.
-- reads: discharge_and_invoice, diagnosis_list_codes
SELECT consultation_id, code AS icdx
FROM discharge_and_invoice
JOIN diagnosis_list_codes ON typed = icdx
