-- Successful claims at the finest level at which five patients share their description.
-- reads: consultation_claims, clean_diagnosis_codes
WITH claims AS (
    SELECT profile_id, claim_amount_new,
        upper(trim(coalesce(invoice_corporate, corporate_name_plan), :white_space)) AS employer,
        year(invoice_date)::INT AS claim_year, month(invoice_date)::INT AS month_no, (
            SELECT left(min(icdx), 3) FROM clean_diagnosis_codes code
            WHERE code.consultation_id = claim.consultation_id
        ) AS category
    FROM consultation_claims claim
    WHERE profile_id IS NOT NULL AND contains(lower(status_discharge), 'success')
), by_month AS (
    SELECT *, count(DISTINCT profile_id)
        OVER (PARTITION BY employer, claim_year, month_no, category) >= 5 AS at_1
    FROM claims
), by_employer AS (
    SELECT *, at_1 OR count(DISTINCT profile_id)
        OVER (PARTITION BY at_1, employer, claim_year, category) >= 5 AS at_2
    FROM by_month
), by_category AS (
    SELECT *, at_2 OR count(DISTINCT profile_id)
        OVER (PARTITION BY at_2, claim_year, category) >= 5 AS at_3
    FROM by_employer
)
SELECT 4 - at_1::INT - at_2::INT - at_3::INT AS level, if(at_2, employer, NULL) AS employer,
    claim_year, if(at_1, month_no, NULL) AS month_no, if(at_3, category, NULL) AS category,
    claim_amount_new
FROM by_category
QUALIFY at_3 OR count(DISTINCT profile_id) OVER (PARTITION BY at_3, claim_year) >= 5
