-- Feed rows that match no consultation, per feed, reason and month.
-- reads: rebased_discharges, rebased_invoice_lines
WITH claims AS (
    SELECT 'discharge' AS feed, consultation_id, old_consultation_id AS legacy_id,
        consultation_date AS claim_date, amount
    FROM rebased_discharges
    UNION ALL
    SELECT 'invoice_line', consultation_id, old_consult_id, invoice_date, amount
    FROM rebased_invoice_lines
), explained AS (
    SELECT *,
        CASE WHEN legacy_id IS NULL THEN if(consultation_id IS NULL, 'no_id', 'unknown_id')
            WHEN legacy_id IN (SELECT old_consult_id FROM consultation) THEN 'late_legacy_id'
            ELSE 'unknown_legacy_id' END AS reason
    FROM claims
    ANTI JOIN consultation ON id = consultation_id
)
SELECT feed, reason, date_trunc('month', claim_date)::DATE AS claim_month, count(*) AS orphans,
    sum(amount) AS amount
FROM explained
GROUP BY ALL
