-- Every consultation with its order, claim, insurer and abuse flags.
-- reads: consultation_claims
-- reads: repeat_diagnosis_bursts, repeat_prescription_bursts, same_day_consultations
SELECT c.* EXCLUDE (consultation_status, order_status),
    c.consultation_status AS order_status,
    (SELECT 1 FROM same_day_consultations f WHERE f.consultation_id = c.consultation_id)
        AS is_consult_in_a_day,
    (SELECT 1 FROM repeat_prescription_bursts f WHERE f.consultation_id = c.consultation_id)
        AS multiple_prescription_order,
    (SELECT 1 FROM repeat_diagnosis_bursts f WHERE f.consultation_id = c.consultation_id)
        AS multiple_icdx
FROM consultation_claims c
