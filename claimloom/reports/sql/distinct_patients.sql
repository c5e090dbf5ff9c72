-- The exact number of patients per department and month, per department, and per month.
WITH versions AS (
    SELECT department_id, patient_profile_id,
        date_trunc('month', make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR)::DATE
            AS local_month
    FROM consultation
    WHERE patient_profile_id IS NOT NULL AND department_id IS NOT NULL
)
SELECT department_id, local_month, count(DISTINCT patient_profile_id) AS patients
FROM versions
GROUP BY GROUPING SETS ((department_id, local_month), (department_id), (local_month))
