-- Days on which a patient has prescriptions from three doctors within seven days.
-- reads: dated_consultations
WITH written AS (
    SELECT patient_profile_id, local_day, doctor_id, consultation_id
    FROM dated_consultations
    JOIN prescription ON consult_id = consultation_id
    WHERE doctor_id IS NOT NULL
)
SELECT own.patient_profile_id, own.local_day, count(DISTINCT recent.doctor_id) AS doctors,
    count(DISTINCT recent.consultation_id) AS consultations, count(*) AS prescriptions
FROM (SELECT DISTINCT patient_profile_id, local_day FROM written) own
JOIN written recent ON recent.patient_profile_id = own.patient_profile_id
    AND recent.local_day BETWEEN own.local_day - 7 AND own.local_day
GROUP BY ALL
HAVING doctors >= 3
