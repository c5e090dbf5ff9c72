-- Each successful claim with the card's spending so far that year.
-- reads: consultation_claims
SELECT consultation_id, member_code, year(invoice_date)::INT AS benefit_year, invoice_date,
    row_number() OVER card_year AS claim_no, claim_amount_new,
    sum(claim_amount_new) OVER card_year AS year_to_date
FROM consultation_claims
WHERE member_code <> '' AND contains(lower(status_discharge), 'success')
WINDOW card_year AS (
    PARTITION BY member_code, year(invoice_date) ORDER BY invoice_date, consultation_id
)
