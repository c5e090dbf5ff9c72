-- Every row of both feeds under its current consultation id.
-- reads: trusted_legacy_ids
WITH claims AS (
    SELECT 'discharge' AS feed,
        * RENAME (consultation_id AS own_id, old_consultation_id AS legacy_id)
    FROM discharge
    UNION ALL BY NAME
    SELECT 'invoice_line' AS feed, * RENAME (consult_id AS own_id, old_consult_id AS legacy_id)
    FROM invoice_line
)
SELECT coalesce(current_id, own_id) AS consultation_id, claims.*
FROM claims
LEFT JOIN trusted_legacy_ids USING (legacy_id)
