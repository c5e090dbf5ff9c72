-- The claims of patients who have more than two on one billing day.
-- reads: screening_events
SELECT consultation_id, profile_id, dt,
    count(*) OVER (PARTITION BY profile_id, dt) AS consult_in_a_day
FROM screening_events
QUALIFY consult_in_a_day > 2
