-- Patients by month of first visit and months since.
-- reads: completed_visits
WITH cohorts AS (
    SELECT patient_profile_id, min(local_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(local_month)) AS cohort_size
    FROM completed_visits
    GROUP BY patient_profile_id
)
SELECT cohort_month, date_diff('month', cohort_month, local_month)::INT AS months_since,
    count(DISTINCT patient_profile_id) AS patients, cohort_size, patients / cohort_size AS retention
FROM completed_visits
JOIN cohorts USING (patient_profile_id)
GROUP BY cohort_month, months_since, cohort_size
