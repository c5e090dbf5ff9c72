-- Insured consultations, patients and money by insurer, employer and month, with subtotals.
-- reads: consultation_claims
WITH insured AS (
    SELECT insurer, profile_id, claim_amount_new,
        upper(trim(coalesce(invoice_corporate, corporate_name_plan), :white_space)) AS employer,
        date_trunc('month', invoice_date)::DATE AS claim_month
    FROM consultation_claims
    WHERE is_b2b_trx_new = 1
)
SELECT (3 - grouping(insurer) - grouping(employer) - grouping(claim_month))::INT AS depth,
    insurer, employer, claim_month, count(*) AS consultations,
    count(DISTINCT profile_id) AS patients, sum(claim_amount_new) AS claim_amount
FROM insured
GROUP BY ROLLUP (insurer, employer, claim_month)
HAVING consultations > 0
