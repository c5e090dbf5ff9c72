-- Each pair of legacy and current id, whether it came in time, and how much it is used.
-- reads: trusted_legacy_ids
WITH pairs AS (
    SELECT old_consult_id, id AS consultation_id, min(ingest_date) AS first_ingest_date
    FROM consultation
    WHERE old_consult_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_ingest_date < DATE '2024-02-10' AS usable,
    (SELECT count(*) FROM trusted_legacy_ids WHERE legacy_id = pairs.old_consult_id)
        AS usable_targets,
    (SELECT count(*) FROM discharge WHERE old_consultation_id = pairs.old_consult_id)
        AS discharge_rows,
    (SELECT count(*) FROM invoice_line i WHERE i.old_consult_id = pairs.old_consult_id)
        AS invoice_rows
FROM pairs
