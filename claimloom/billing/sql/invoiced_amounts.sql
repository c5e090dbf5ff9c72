-- The sorted positive amounts of the distinct invoice lines, per payer and year.
WITH charges AS (
    SELECT *, coalesce(approve_konsul, 0)::DECIMAL(19, 2) + coalesce(approve_obat, 0) AS amount
    FROM (SELECT DISTINCT * FROM invoice_line)
)
SELECT upper(trim(payor, :white_space)) AS payer, year(invoice_date) AS invoice_year,
    list(amount ORDER BY amount) AS amounts
FROM charges
WHERE amount > 0
GROUP BY ALL
