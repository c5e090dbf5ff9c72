-- Each consultation with its order, payer, department and patient.
-- reads: consultation_current, consultation_payloads, member_dimension
WITH first_link AS (
    SELECT DISTINCT ON (consultation_id) * FROM consult_order_map
    ORDER BY consultation_id, old_consult_id NULLS FIRST, order_id NULLS FIRST
), first_plan AS (
    SELECT DISTINCT ON (member_code) * FROM member_dimension
    ORDER BY member_code, payor_code NULLS FIRST, payor_name NULLS FIRST, corporate_name NULLS FIRST
), first_profile AS (
    SELECT DISTINCT ON (code) * FROM patient_profile ORDER BY code, id
)
SELECT c.consultation_id, c.created_at, c.updated_at, c.doctor_id, link.old_consult_id,
    link.order_id, coalesce(c.patient_profile_id, profile.id)::VARCHAR AS profile_id,
    c.patient_user_id AS user_id, payload.total,
    coalesce(profile.name, payload.name) AS patient_name, unit.name AS doctor_dpt_name,
    c.consultation_status, medicine.order_status, 'CONSULTATION' AS order_type, payload.member_code,
    if(unit.id IN (1, 28), 'GP', 'SP') AS consultation_type,
    plan.payor_code, plan.payor_name, plan.corporate_name
FROM consultation_current c
JOIN consultation_payloads payload USING (consultation_id)
LEFT JOIN first_link link USING (consultation_id)
LEFT JOIN first_plan plan ON plan.member_code = payload.member_code
LEFT JOIN first_profile profile ON profile.code = payload.profile_code
LEFT JOIN medicine_order medicine ON medicine.id = link.order_id
LEFT JOIN org_unit unit ON unit.id = c.department_id
