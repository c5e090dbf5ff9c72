-- The successful claims of known patients, dated by their billing day.
-- reads: consultation_claims
SELECT consultation_id, profile_id, invoice_date AS dt, icdx,
    coalesce(rx_approved_price > 0, false)::INT AS prescription_flag
FROM consultation_claims
WHERE profile_id IS NOT NULL AND contains(lower(status_discharge), 'success')
