-- A patient's visits for one diagnosis category, cut wherever more than seven days pass.
-- reads: completed_visits, consultation_diagnoses
WITH visits AS (
    SELECT DISTINCT consultation_id, patient_profile_id, icdx[1:3] AS category, local_day, doctor_id
    FROM completed_visits
    JOIN consultation_diagnoses USING (consultation_id)
), gaps AS (
    SELECT *, local_day - lag(local_day) OVER (
        PARTITION BY patient_profile_id, category ORDER BY local_day
    ) AS gap
    FROM visits
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 7) OVER (
        PARTITION BY patient_profile_id, category ORDER BY local_day
    )::INT AS episode_no
    FROM gaps
)
SELECT patient_profile_id, category, episode_no, min(local_day) AS first_day,
    max(local_day) AS last_day, count(*) AS consultations, count(DISTINCT doctor_id) AS doctors
FROM numbered
GROUP BY ALL
