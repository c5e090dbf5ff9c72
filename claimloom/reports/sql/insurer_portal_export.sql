-- The control totals of each insurer's delivery.
-- reads: consultation_claims
SELECT coalesce(nullif(insurer, ''), 'UNKNOWN') AS recipient, count(*) AS row_count,
    sum(claim_amount_new) AS claim_amount, min(invoice_date) AS first_date,
    max(invoice_date) AS last_date
FROM consultation_claims
WHERE is_b2b_trx_new = 1
GROUP BY ALL
