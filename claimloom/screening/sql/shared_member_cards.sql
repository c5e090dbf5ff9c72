-- Cards that several patients have used.
-- reads: consultation_current, consultation_payloads
WITH uses AS (
    SELECT member_code, patient_profile_id, patient_user_id,
        count(*) OVER (PARTITION BY member_code, patient_profile_id) AS own_uses
    FROM consultation_current
    JOIN consultation_payloads USING (consultation_id)
    WHERE patient_profile_id IS NOT NULL AND member_code <> ''
)
SELECT member_code, count(DISTINCT patient_profile_id) AS patients,
    count(DISTINCT patient_user_id) AS accounts, count(*) AS consultations,
    first(patient_profile_id ORDER BY own_uses DESC, patient_profile_id) AS main_profile_id,
    count(*) - max(own_uses) AS other_consultations
FROM uses
GROUP BY member_code
HAVING patients >= 2
