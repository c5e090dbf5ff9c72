-- What each of the six derived tables holds for each consultation id, null being one id.
-- reads: discharge_and_invoice, consult_and_order, consultation_claims
-- reads: fraud_flagging, master_table, clean_diagnosis_codes
WITH mentions AS (
    SELECT consultation_id, 'reconciled' AS kind FROM discharge_and_invoice
    UNION ALL SELECT consultation_id, 'flag' FROM fraud_flagging
    UNION ALL SELECT consultation_id, 'code' FROM clean_diagnosis_codes
    UNION ALL SELECT consultation_id, 'overview' FROM consult_and_order
), counted AS (
    SELECT consultation_id, count(*) FILTER (kind = 'reconciled') AS reconciled_rows,
        count(*) FILTER (kind = 'flag') AS flag_rows, count(*) FILTER (kind = 'code') AS code_rows
    FROM mentions
    GROUP BY consultation_id
)
SELECT counted.*, overview.max_trx, overview.success_flag,
    claim.invoice_date, claim.insurer, claim.claim_amount_new,
    master.claim_amount_new AS master_amount,
    if(master.consultation_id IS NULL, NULL, list_count(
        [is_consult_in_a_day, multiple_prescription_order, multiple_icdx]
    ))::INT AS master_flags
FROM counted
LEFT JOIN consult_and_order overview USING (consultation_id)
LEFT JOIN consultation_claims claim USING (consultation_id)
LEFT JOIN master_table master USING (consultation_id)
