-- Daily, weekly and monthly active patients for every calendar day.
-- reads: completed_visits
WITH visits AS (
    SELECT DISTINCT patient_profile_id AS patient, local_day AS visit_day,
        min(local_day) OVER (PARTITION BY patient_profile_id) AS first_day
    FROM completed_visits
), calendar AS (
    SELECT unnest(generate_series(min(visit_day), max(visit_day), INTERVAL 1 DAY))::DATE
        AS local_day
    FROM visits
)
SELECT local_day,
    count(DISTINCT patient) FILTER (visit_day = local_day) AS active_1d,
    count(DISTINCT patient) FILTER (visit_day > local_day - 7) AS active_7d,
    count(DISTINCT patient) AS active_30d,
    count(DISTINCT patient) FILTER (first_day = local_day) AS new_patients
FROM calendar
LEFT JOIN visits ON visit_day BETWEEN local_day - 29 AND local_day
GROUP BY local_day
