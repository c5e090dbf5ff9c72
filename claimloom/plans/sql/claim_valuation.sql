-- Each consultation's claim amount, billing day, local times and insured-business flag.
-- reads: dated_consultations, consultation_payloads, latest_claim
SELECT consultation_id,
    created_at + INTERVAL 7 HOUR AS created_at_jkt,
    updated_at + INTERVAL 7 HOUR AS updated_at_jkt,
    (coalesce(member_code, status_discharge) IS NOT NULL)::INT AS is_b2b_trx_new,
    (coalesce(invoice_rx_fee, rx_approved_price, 0)::DECIMAL(19, 2)
        + coalesce(invoice_consult_fee, consult_approved_price, 0))::DECIMAL(19, 2)
        AS claim_amount_new,
    if(coalesce(invoice_date, consultation_date) >= DATE '2022-01-01',
        coalesce(invoice_date, consultation_date), local_day) AS invoice_date
FROM dated_consultations
JOIN consultation_payloads USING (consultation_id)
LEFT JOIN latest_claim USING (consultation_id)
