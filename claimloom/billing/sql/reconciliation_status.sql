-- Approved against invoiced money per consultation.
-- reads: rebased_discharges, rebased_invoice_lines
WITH decided AS (
    SELECT consultation_id, count(*) AS n, sum(amount) AS money FROM rebased_discharges
    WHERE contains(lower(status_discharge), 'success')
    GROUP BY ALL
), billed AS (
    SELECT consultation_id, count(*) AS n, sum(amount) AS money FROM rebased_invoice_lines
    GROUP BY ALL
)
SELECT consultation_id,
    coalesce(decided.n, 0) AS discharges, coalesce(billed.n, 0) AS invoice_lines,
    coalesce(decided.money, 0) AS approved, coalesce(billed.money, 0) AS invoiced,
    invoiced - approved AS difference,
    CASE WHEN billed.n IS NULL THEN 'not_invoiced' WHEN decided.n IS NULL THEN 'not_approved'
        ELSE ['under', 'equal', 'over'][sign(difference) + 2] END AS outcome
FROM decided
FULL JOIN billed USING (consultation_id)
WHERE consultation_id IS NOT NULL
