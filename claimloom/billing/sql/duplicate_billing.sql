-- Consultations that were charged more than once.
-- reads: rebased_invoice_lines
SELECT consultation_id, count(*) FILTER (amount > 0) AS charges,
    count(DISTINCT invoice) FILTER (amount > 0) AS invoices,
    max(amount)::DECIMAL(19, 2) AS largest_charge, sum(amount) AS net_amount,
    greatest(net_amount - largest_charge, 0) AS excess
FROM rebased_invoice_lines
WHERE consultation_id IS NOT NULL
    AND upper(trim(final_status, :white_space)) IS DISTINCT FROM 'REJECTED'
GROUP BY consultation_id
HAVING charges >= 2
