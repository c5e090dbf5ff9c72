-- The claims flagged for a repeated diagnosis.
-- reads: anchored_bursts
SELECT DISTINCT consultation_id, profile_id, dt FROM anchored_bursts WHERE rule = 'diagnosis'
