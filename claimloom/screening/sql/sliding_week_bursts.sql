-- Claims in any eight-day span with three claims of the patient for one cleaned diagnosis.
-- reads: screening_events, consultation_diagnoses, repeat_diagnosis_bursts
WITH placed AS (
    SELECT consultation_id, code.icdx, profile_id, dt, dt - unnest(range(8))::INT AS span_start
    FROM screening_events
    JOIN consultation_diagnoses code USING (consultation_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY profile_id, icdx, span_start) AS in_span FROM placed
), peaks AS (
    SELECT consultation_id, icdx, profile_id, dt, max(in_span) AS peak FROM counted GROUP BY ALL
)
SELECT *, consultation_id IN (SELECT consultation_id FROM repeat_diagnosis_bursts) AS caught
FROM peaks
WHERE peak >= 3
