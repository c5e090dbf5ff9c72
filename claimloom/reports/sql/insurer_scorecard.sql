-- Approvals and payments per insurer and quarter, each distinct feed row counting once.
-- reads: trusted_legacy_ids
WITH first_ids AS (
    SELECT legacy_id, min(current_id) AS current_id FROM trusted_legacy_ids GROUP BY legacy_id
), feed_rows AS (
    SELECT *, payor_name AS payor, consultation_date AS day, true AS is_decision,
        coalesce(current_id, consultation_id) AS id
    FROM (SELECT DISTINCT * FROM discharge)
    LEFT JOIN first_ids ON legacy_id = old_consultation_id
    UNION ALL BY NAME
    SELECT payor, invoice_date AS day, upper(trim(final_status, :white_space)) AS outcome,
        coalesce(current_id, consult_id) AS id
    FROM (SELECT DISTINCT * FROM invoice_line)
    LEFT JOIN first_ids ON legacy_id = old_consult_id
), spellings AS (
    SELECT DISTINCT ON (spelling) lower(trim(typed, :white_space)) AS spelling,
        upper(trim(insurance_name, :white_space)) AS found
    FROM (
        SELECT if(sheet = 'payor_code', 1, 3) AS step, alias_text AS typed, insurance_name
        FROM insurer_alias WHERE sheet IN ('payor_code', 'old_name')
        UNION ALL
        SELECT 2, insurance_name, insurance_name FROM insurer_alias WHERE sheet = 'payor_code'
    )
    WHERE found IS NOT NULL
    ORDER BY spelling, step, found
), addressed AS (
    SELECT *, coalesce(found, upper(trim(payor, :white_space))) AS named
    FROM feed_rows
    LEFT JOIN spellings ON spelling = lower(trim(payor, :white_space))
), resolved AS (
    SELECT *, regexp_matches(lower(status_discharge), '\bsuccess') AS approved, coalesce((
        SELECT min(other.named) FROM addressed other
        WHERE own.named IN ('AAA', 'KLAIMORA', 'PT ORVANA (KLAIMORA)')
            AND other.id = own.id AND other.is_decision AND other.named <> ''
    ), named) AS insurer
    FROM addressed own
)
SELECT insurer, date_trunc('quarter', day)::DATE AS quarter_start,
    count(status_discharge) AS decided,
    count(*) FILTER (approved) AS successful,
    coalesce(sum(rx_fee_ops_admin), 0) + coalesce(sum(consult_fee_ops), 0) AS asked_amount,
    coalesce(sum(rx_fee_rx_excess) FILTER (approved), 0)
        + coalesce(sum(consult_fee_consult_excess) FILTER (approved), 0) AS approved_amount,
    count(*) FILTER (outcome = 'PAID') AS paid,
    count(*) FILTER (outcome = 'REJECTED') AS rejected,
    successful / nullif(decided, 0) AS success_rate,
    approved_amount::DOUBLE / nullif(asked_amount, 0) AS approved_share,
    rejected / nullif(paid + rejected, 0) AS rejection_rate
FROM resolved
WHERE insurer <> ''
GROUP BY insurer, quarter_start
