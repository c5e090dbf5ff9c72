-- One row per flagged consultation, with all its flags.
-- reads: fraud_flagging
SELECT consultation_id, date, profile_id,
    max(is_consult_in_a_day) AS is_consult_in_a_day,
    max(multiple_prescription_order) AS multiple_prescription_order,
    max(multiple_icdx) AS multiple_icdx
FROM fraud_flagging
GROUP BY ALL
