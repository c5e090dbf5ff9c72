-- The claims flagged for repeatedly coming with, or without, medicine.
-- reads: anchored_bursts
SELECT consultation_id, profile_id, dt, series::INT AS prescription_flag
FROM anchored_bursts
WHERE rule = 'prescription'
