-- Claims whose payer, however its spelling is read, is behind none of the card's plans.
-- reads: consultation_claims, member_dimension
WITH cards AS (
    SELECT member_code, list(upper(trim(payor_name, :white_space))) AS insurers
    FROM member_dimension
    WHERE member_code <> '' AND payor_name IS NOT NULL
    GROUP BY member_code
), known AS (
    SELECT DISTINCT unnest(insurers) AS insurer FROM cards
), spellings AS (
    SELECT lower(trim(unnest([alias_text, insurance_name]), :white_space)) AS spelling,
        upper(trim(insurance_name, :white_space)) AS insurer
    FROM insurer_alias
    UNION SELECT lower(insurer), insurer FROM known
), meanings AS (
    SELECT spelling, list(insurer) AS meant FROM spellings JOIN known USING (insurer) GROUP BY ALL
), addressed AS (
    SELECT *, if(insurance_name IN (
        SELECT spelling FROM spellings WHERE insurer IN ('AAA', 'KLAIMORA', 'PT ORVANA (KLAIMORA)')
    ), lower(trim(payor_name, :white_space)), insurance_name) AS spelling
    FROM consultation_claims
)
SELECT consultation_id, member_code, list_min(meant) AS insurer, invoice_id, claim_amount_new,
    list_min(insurers) AS card_insurer
FROM addressed
JOIN cards USING (member_code)
JOIN meanings USING (spelling)
WHERE NOT list_has_any(insurers, meant)
