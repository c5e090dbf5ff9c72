-- The legacy ids that were loaded in time, with the consultations they stand for.
SELECT old_consult_id AS legacy_id, id AS current_id
FROM consultation
GROUP BY ALL
HAVING legacy_id IS NOT NULL AND min(ingest_date) < DATE '2024-02-10'
