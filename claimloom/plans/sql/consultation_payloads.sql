-- Card, total and patient identity from each current consultation's JSON.
-- reads: consultation_current, payload_fields
SELECT c.consultation_id, insurance.total, insurance.member_code,
    patient.name, patient.profile_code,
    CASE WHEN coalesce(c.insurance_data, '') = '' THEN 'missing'
        WHEN insurance.payload IS NULL THEN 'bad' ELSE 'ok' END AS insurance_state,
    CASE WHEN coalesce(c.patient_profile_data, '') = '' THEN 'missing'
        WHEN patient.payload IS NULL THEN 'bad' ELSE 'ok' END AS profile_state
FROM consultation_current c
LEFT JOIN payload_fields insurance ON insurance.payload = c.insurance_data
LEFT JOIN payload_fields patient ON patient.payload = c.patient_profile_data
