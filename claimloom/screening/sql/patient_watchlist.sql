-- Each insurer's twenty patients with the most money in flagged claims.
-- reads: successful_claims
WITH patients AS (
    SELECT insurer, profile_id, count(*) AS flagged_claims, sum(claim_amount_new) AS flagged_amount,
        (count(DISTINCT is_consult_in_a_day) + count(DISTINCT multiple_prescription_order)
            + count(DISTINCT multiple_icdx))::INT AS rules_hit,
        min(invoice_date) AS first_date, max(invoice_date) AS last_date
    FROM successful_claims
    WHERE is_flagged AND insurer IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY insurer ORDER BY flagged_amount DESC, flagged_claims DESC, profile_id
)::INT AS place
FROM patients
QUALIFY place <= 20
