-- Each consultation's most recently billed row, with the diagnosis texts of all its rows.
-- reads: discharge_and_invoice
WITH latest AS (
    SELECT DISTINCT ON (consultation_id) * FROM discharge_and_invoice
    ORDER BY consultation_id, invoice_date DESC NULLS LAST,
        invoice_id NULLS FIRST, icdx NULLS FIRST,
        rx_total_ops NULLS FIRST, rx_approved_price NULLS FIRST, consult_total_ops NULLS FIRST,
        consult_approved_price NULLS FIRST, coshare NULLS FIRST, status_discharge NULLS FIRST,
        consultation_date NULLS FIRST, corporate_name NULLS FIRST, payor_name NULLS FIRST,
        invoice_claim_id NULLS FIRST, invoice_order_id NULLS FIRST, invoice_order_id2 NULLS FIRST,
        invoice_consult_fee NULLS FIRST, invoice_rx_fee NULLS FIRST, final_status NULLS FIRST,
        invoice_corporate NULLS FIRST, insurance_name NULLS FIRST
), texts AS (
    SELECT consultation_id, string_agg(icdx, ',' ORDER BY icdx) AS listed
    FROM discharge_and_invoice
    GROUP BY consultation_id
)
SELECT latest.* REPLACE (texts.listed AS icdx)
FROM latest
JOIN texts USING (consultation_id)
