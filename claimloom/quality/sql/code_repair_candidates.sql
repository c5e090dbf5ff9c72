-- Glued codes that the repair table lacks.
-- reads: diagnosis_tokens
SELECT raw_token, regexp_replace(raw_token, '([0-9])[./;-]?([A-Z])', '\1,\2', 'g') AS proposed,
    count(*) AS occurrences
FROM (SELECT icdx FROM discharge UNION ALL SELECT icdx FROM invoice_line)
JOIN diagnosis_tokens ON typed = icdx
ANTI JOIN code_repair USING (raw_token)
WHERE regexp_full_match(raw_token, '[A-Z]\d\d(\.\d\d?)?([./;-]?[A-Z]\d\d(\.\d\d?)?)+')
GROUP BY raw_token
