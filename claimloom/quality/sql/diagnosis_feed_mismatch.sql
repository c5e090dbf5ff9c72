-- Consultations whose discharges and invoice lines name different sets of diagnoses.
-- reads: rebased_discharges, rebased_invoice_lines, diagnosis_list_codes
WITH decided AS (
    SELECT consultation_id, list(DISTINCT code ORDER BY code) AS told
    FROM rebased_discharges JOIN diagnosis_list_codes ON typed = icdx
    WHERE code IS NOT NULL
    GROUP BY ALL
), invoiced AS (
    SELECT consultation_id, list(DISTINCT code ORDER BY code) AS billed
    FROM rebased_invoice_lines JOIN diagnosis_list_codes ON typed = icdx
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT consultation_id,
    nullif(array_to_string([c FOR c IN told IF c NOT IN billed], ','), '') AS only_discharge,
    nullif(array_to_string([c FOR c IN billed IF c NOT IN told], ','), '') AS only_invoice,
    len(list_intersect(told, billed))::INT AS shared_codes
FROM decided
JOIN invoiced USING (consultation_id)
WHERE told <> billed
