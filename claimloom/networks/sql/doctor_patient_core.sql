-- The ties that remain once patients with under two and doctors with under three are peeled off.
-- reads: consultation_current
WITH RECURSIVE peeled AS (
    SELECT 0 AS step, false AS stable, patient_profile_id, doctor_id, count(*) AS consultations
    FROM consultation_current
    WHERE patient_profile_id IS NOT NULL AND doctor_id IS NOT NULL
        AND consultation_id IN (SELECT consult_id FROM prescription)
    GROUP BY patient_profile_id, doctor_id
    HAVING consultations >= 2
    UNION ALL
    SELECT step + 1, bool_and(stays) OVER (), patient_profile_id, doctor_id, consultations
    FROM (
        SELECT *, count(*) OVER (PARTITION BY patient_profile_id) >= 2
            AND count(*) OVER (PARTITION BY doctor_id) >= 3 AS stays
        FROM peeled
        WHERE NOT stable
    )
    QUALIFY stays
)
SELECT patient_profile_id, doctor_id, consultations,
    count(*) OVER (PARTITION BY patient_profile_id) AS patient_ties,
    count(*) OVER (PARTITION BY doctor_id) AS doctor_ties
FROM peeled
WHERE stable
