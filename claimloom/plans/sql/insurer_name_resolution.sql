-- Each consultation's insurer and the lookup that decided it.
-- reads: consultation_enriched, latest_claim
WITH asked AS (
    SELECT consultation_id, lower(e.payor_code) AS card_payer,
        lower(trim(coalesce(claim.insurance_name, claim.payor_name), :white_space)) AS claim_payer,
        upper(trim(claim.payor_name, :white_space)) AS typed
    FROM consultation_enriched e
    LEFT JOIN latest_claim claim USING (consultation_id)
), known AS (
    SELECT sheet, lower(trim(alias_text, :white_space)) AS alias,
        lower(trim(insurance_name, :white_space)) AS name,
        upper(trim(insurance_name, :white_space)) AS found
    FROM insurer_alias
    WHERE insurance_name IS NOT NULL
), hits AS (
    SELECT consultation_id, 1 AS step, 'claim_code' AS matched_by, found
    FROM asked JOIN known ON sheet = 'payor_code' AND alias = claim_payer
    UNION ALL
    SELECT consultation_id, 2, 'member_code', found
    FROM asked JOIN known ON sheet = 'payor_code' AND alias = card_payer
    UNION ALL
    SELECT consultation_id, 3, 'known_name', found
    FROM asked JOIN known ON sheet = 'payor_code' AND name = claim_payer
    UNION ALL
    SELECT consultation_id, 4, 'old_name', found
    FROM asked JOIN known ON sheet = 'old_name' AND alias = claim_payer
    UNION ALL
    SELECT consultation_id, 5, if(typed IS NULL, 'none', 'payor_name'), typed FROM asked
), best AS (
    SELECT DISTINCT ON (consultation_id) * FROM hits ORDER BY consultation_id, step, found
)
SELECT consultation_id, claim_payer, matched_by,
    if(found IN ('AAA', 'KLAIMORA', 'PT ORVANA (KLAIMORA)'), typed, found) AS insurer
FROM asked
JOIN best USING (consultation_id)
