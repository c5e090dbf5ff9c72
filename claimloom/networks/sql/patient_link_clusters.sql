-- The profiles that each profile reaches through shared accounts and cards.
-- reads: consultation_current, consultation_payloads
WITH RECURSIVE uses AS (
    SELECT DISTINCT patient_profile_id AS profile, patient_user_id AS account, member_code AS card
    FROM consultation_current
    JOIN consultation_payloads USING (consultation_id)
    WHERE patient_profile_id IS NOT NULL
), neighbours AS (
    SELECT a.profile AS one, b.profile AS other FROM uses a JOIN uses b USING (account)
    UNION
    SELECT a.profile, b.profile FROM uses a JOIN uses b USING (card) WHERE card <> ''
), reach AS (
    SELECT profile, profile AS reached FROM uses
    UNION
    SELECT profile, other FROM reach JOIN neighbours ON one = reached
)
SELECT profile AS patient_profile_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY profile
