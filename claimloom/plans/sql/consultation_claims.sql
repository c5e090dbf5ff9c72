-- Each consultation with its latest claim, the claim's value and its insurer.
-- reads: consult_and_order, latest_claim, claim_valuation, insurer_name_resolution
SELECT visit.* EXCLUDE (payor_code, payor_name, corporate_name),
    visit.payor_name AS payor_name_plan,
    visit.corporate_name AS corporate_name_plan,
    claim.* EXCLUDE (consultation_id, invoice_date, icdx, insurance_name),
    lower(visit.payor_code) AS payor_code,
    resolved.claim_payer AS insurance_name,
    valued.* EXCLUDE (consultation_id),
    claim.icdx,
    resolved.insurer
FROM consult_and_order visit
JOIN claim_valuation valued ON valued.consultation_id = visit.consultation_id
JOIN insurer_name_resolution resolved ON resolved.consultation_id = visit.consultation_id
LEFT JOIN latest_claim claim ON claim.consultation_id = visit.consultation_id
