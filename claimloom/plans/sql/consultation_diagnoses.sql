-- The distinct usable codes of each consultation.
-- reads: clean_diagnosis_codes
SELECT DISTINCT * FROM clean_diagnosis_codes WHERE consultation_id IS NOT NULL AND icdx IS NOT NULL
