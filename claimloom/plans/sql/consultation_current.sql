-- The latest loaded version of each consultation.
SELECT DISTINCT ON (id) id AS consultation_id, * EXCLUDE (id)
FROM consultation
ORDER BY id, created_at DESC, updated_at DESC, ingest_date DESC,
    old_consult_id NULLS FIRST, doctor_id NULLS FIRST, department_id NULLS FIRST,
    patient_profile_id NULLS FIRST, patient_user_id NULLS FIRST, insurance_data NULLS FIRST,
    patient_profile_data NULLS FIRST, consultation_status NULLS FIRST
