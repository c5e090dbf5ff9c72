-- The claims with the smallest digests per insurer, among the flagged and among the others.
-- reads: successful_claims
WITH ranked AS (
    SELECT consultation_id, insurer, is_flagged AS flagged, claim_amount_new,
        count(*) OVER stratum AS stratum_size,
        row_number() OVER (stratum ORDER BY sha256('audit:' || consultation_id)) AS place
    FROM successful_claims
    WINDOW stratum AS (PARTITION BY insurer, is_flagged)
)
SELECT * EXCLUDE (place), stratum_size / ceil(stratum_size / if(flagged, 10, 100)) AS weight
FROM ranked
WHERE place <= ceil(stratum_size / if(flagged, 10, 100))
