-- The consultations behind the orders that each unmatched invoice line quotes.
-- reads: rebased_invoice_lines
WITH lost AS (
    SELECT claim_id, invoice, invoice_date, order_id, order_id_2,
        [
            regexp_extract(typed, '[0-9]+')::BIGINT FOR typed IN [order_id, order_id_2]
            IF regexp_full_match(trim(typed, :white_space), '#?[0-9]{1,18}(\.0)?')
        ] AS named
    FROM rebased_invoice_lines
    ANTI JOIN consultation ON id = consultation_id
), searched AS (
    SELECT *, (
        SELECT list(DISTINCT link.consultation_id) FROM consult_order_map link
        WHERE link.order_id IN (named[1], named[2])
            AND link.consultation_id IN (SELECT id FROM consultation)
    ) AS found
    FROM lost
)
SELECT * EXCLUDE (named, found), coalesce(len(found), 0) AS candidates,
    CASE WHEN len(found) = 1 THEN found[1] END AS consultation_id
FROM searched
