-- Approved money that was not invoiced by 2024-10-01, per payer and band of age.
-- reads: rebased_discharges, rebased_invoice_lines
WITH unbilled AS (
    SELECT *, DATE '2024-10-01' - consultation_date AS age
    FROM rebased_discharges decided
    WHERE consultation_id IS NOT NULL AND contains(lower(status_discharge), 'success')
        AND coalesce(age, 0) >= 0
        AND NOT EXISTS (
            FROM rebased_invoice_lines billed
            WHERE billed.consultation_id = decided.consultation_id
                AND coalesce(invoice_date <= DATE '2024-10-01', true)
        )
)
SELECT upper(trim(payor_name, :white_space)) AS payer,
    CASE WHEN age IS NULL THEN 'undated' WHEN age > 365 THEN 'over 365' WHEN age > 90 THEN '91-365'
        WHEN age > 30 THEN '31-90' ELSE '0-30' END AS age_band,
    count(*) AS discharges, sum(amount) AS amount
FROM unbilled
GROUP BY ALL
