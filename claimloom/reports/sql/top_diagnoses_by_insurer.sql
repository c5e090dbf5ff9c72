-- Each insurer's ten most frequent diagnoses per year.
-- reads: consultation_claims, consultation_diagnoses
WITH counted AS (
    SELECT insurer, year(invoice_date)::INT AS claim_year, code.icdx, count(*) AS consultations,
        count(DISTINCT profile_id) AS patients, sum(claim_amount_new) AS claim_amount
    FROM consultation_claims
    JOIN consultation_diagnoses code USING (consultation_id)
    WHERE insurer IS NOT NULL AND contains(lower(status_discharge), 'success')
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY insurer, claim_year ORDER BY consultations DESC, icdx)::INT
        AS place
FROM counted
QUALIFY place <= 10
