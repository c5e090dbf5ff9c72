-- Each doctor's flagged claims against those of the department's other doctors.
-- reads: successful_claims
WITH doctors AS (
    SELECT doctor_id, doctor_dpt_name, count(*) AS claims, count(*) FILTER (is_flagged) AS flagged
    FROM successful_claims
    WHERE doctor_id IS NOT NULL AND doctor_dpt_name IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT sum(peer.flagged) / sum(peer.claims) FROM doctors peer
        WHERE peer.doctor_dpt_name = own.doctor_dpt_name AND peer.doctor_id <> own.doctor_id
    ) AS peer_rate
    FROM doctors own
)
SELECT *, CASE WHEN peer_rate > 0 AND peer_rate < 1
    THEN (flagged - claims * peer_rate) / sqrt(claims * peer_rate * (1 - peer_rate)) END AS z_score
FROM compared
