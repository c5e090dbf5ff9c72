-- The current consultations that a known patient completed.
-- reads: dated_consultations
SELECT * FROM dated_consultations
WHERE patient_profile_id IS NOT NULL AND consultation_status = 'COMPLETED'
