-- The flagged claims: one row for a claim with a repeated diagnosis, otherwise one per flag.
-- reads: repeat_diagnosis_bursts, repeat_prescription_bursts, same_day_consultations
WITH raised AS (
    SELECT consultation_id, dt, profile_id, 'day' AS flag FROM same_day_consultations
    UNION ALL
    SELECT consultation_id, dt, profile_id, 'prescription' FROM repeat_prescription_bursts
    UNION ALL
    SELECT consultation_id, dt, profile_id, 'diagnosis' FROM repeat_diagnosis_bursts
), placed AS (
    SELECT *, if(bool_or(flag = 'diagnosis') OVER (PARTITION BY consultation_id), '', flag) AS line
    FROM raised
)
SELECT consultation_id, dt AS date, profile_id,
    max(1) FILTER (flag = 'day') AS is_consult_in_a_day,
    max(1) FILTER (flag = 'prescription') AS multiple_prescription_order,
    max(1) FILTER (flag = 'diagnosis') AS multiple_icdx
FROM placed
GROUP BY consultation_id, dt, profile_id, line
