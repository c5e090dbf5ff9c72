-- Standing charges for known consultations that were not completed at the end of the billing day.
-- reads: rebased_invoice_lines
WITH beginnings AS (
    SELECT id AS consultation_id,
        (make_timestamp(epoch_us(min(created_at))) + INTERVAL 7 HOUR)::DATE AS first_day
    FROM consultation
    GROUP BY id
), dated AS (
    SELECT consultation_id, invoice, claim_id, invoice_date, amount, (
        SELECT upper(consultation_status) AS status FROM consultation
        WHERE id = consultation_id
            AND (make_timestamp(epoch_us(updated_at)) + INTERVAL 7 HOUR)::DATE <= invoice_date
        ORDER BY updated_at DESC, ingest_date DESC, status NULLS FIRST
        LIMIT 1
    ) AS status_when_billed
    FROM rebased_invoice_lines
    WHERE amount > 0 AND upper(trim(final_status, :white_space)) IS DISTINCT FROM 'REJECTED'
)
SELECT dated.*, CASE WHEN invoice_date < first_day THEN 'not_started'
    WHEN status_when_billed IS NULL THEN 'status_unknown' ELSE 'not_completed' END AS finding
FROM dated
JOIN beginnings USING (consultation_id)
WHERE invoice_date < first_day OR status_when_billed IS DISTINCT FROM 'COMPLETED'
