-- Claims whose medicine fee is far above the quartiles of their diagnosis.
-- reads: latest_claim, consultation_diagnoses
WITH fees AS (
    SELECT consultation_id, code.icdx, coalesce(invoice_rx_fee, rx_approved_price) AS medicine_fee
    FROM latest_claim
    JOIN consultation_diagnoses code USING (consultation_id)
    WHERE medicine_fee > 0
), quartiles AS (
    SELECT icdx, count(*) AS peers,
        list(medicine_fee ORDER BY medicine_fee)[(count(*) + 3) // 4] AS q1,
        list(medicine_fee ORDER BY medicine_fee)[(3 * count(*) + 3) // 4] AS q3
    FROM fees
    GROUP BY icdx
)
SELECT * FROM fees JOIN quartiles USING (icdx)
WHERE peers >= 20 AND medicine_fee > q3 + 3 * (q3::DECIMAL(30, 2) - q1)
