-- Invoiced money by month of service and months of delay.
-- reads: rebased_invoice_lines, dated_consultations
WITH cells AS (
    SELECT local_month AS service_month,
        date_diff('month', local_month, invoice_date)::INT AS lag_months,
        count(*) AS invoice_lines, sum(amount) AS amount
    FROM rebased_invoice_lines
    JOIN dated_consultations USING (consultation_id)
    WHERE invoice_date >= local_month
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY service_month ORDER BY lag_months) AS cumulative_amount
FROM cells
