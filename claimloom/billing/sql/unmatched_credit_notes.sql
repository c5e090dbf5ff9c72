-- Credit notes that outnumber their consultation's charges of the same amount.
-- reads: rebased_invoice_lines
WITH credits AS (
    SELECT consultation_id, -amount AS line_amount, count(*) AS credit_notes
    FROM rebased_invoice_lines
    WHERE amount < 0 AND consultation_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT count(*) FROM rebased_invoice_lines line
        WHERE line.consultation_id = credits.consultation_id AND line.amount = line_amount
    ) AS charges
    FROM credits
)
SELECT *, (credit_notes - charges) * line_amount AS overcredited
FROM compared
WHERE credit_notes > charges
