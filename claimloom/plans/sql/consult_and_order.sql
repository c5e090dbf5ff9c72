-- Each enriched consultation with its patient's history and its funnel flags.
-- reads: consultation_enriched, discharge_and_invoice
WITH facts AS (
    SELECT e.*,
        min(created_at) FILTER (counts) OVER patient AS first_trx_date,
        nullif(count(*) FILTER (counts) OVER patient, 0) AS max_trx,
        EXISTS (FROM prescription WHERE consult_id = e.consultation_id) AS prescribed,
        EXISTS (
            FROM consult_order_map link
            WHERE link.consultation_id = e.consultation_id AND link.order_id IS NOT NULL
        ) AS ordered,
        EXISTS (
            FROM discharge_and_invoice claim
            WHERE claim.consultation_id = e.consultation_id
                AND contains(lower(status_discharge), 'success')
        ) AS claimed
    FROM (
        SELECT *, profile_id IS NOT NULL AND consultation_status = 'COMPLETED' AS counts
        FROM consultation_enriched
    ) e
    WINDOW patient AS (PARTITION BY profile_id)
)
SELECT * EXCLUDE (counts, prescribed, ordered, claimed),
    CASE WHEN max_trx > 3 THEN 'More than 3 Consults' WHEN max_trx > 1 THEN '2-3 Consults'
        WHEN max_trx > 0 THEN '1 Consult' END AS consult_per_user,
    (prescribed OR ordered)::INT AS rx_flag,
    ordered::INT AS order_flag,
    claimed::INT AS success_flag
FROM facts
