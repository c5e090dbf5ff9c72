-- Claim numbers and medicine orders whose lines cannot all belong to one consultation.
-- reads: rebased_invoice_lines
WITH lines AS (
    SELECT * EXCLUDE (consultation_id), list(consultation_id) AS ids
    FROM rebased_invoice_lines
    WHERE consultation_id IS NOT NULL
    GROUP BY ALL
), quoted AS (
    SELECT ids, amount, 'claim' AS kind, upper(trim(claim_id, :white_space)) AS number
    FROM lines
    WHERE regexp_matches(claim_id, '[0-9]')
    UNION ALL
    SELECT ids, amount, 'order', unnest(list_distinct([
        regexp_extract(typed, '[0-9]+')::BIGINT::VARCHAR FOR typed IN [order_id, order_id_2]
        IF regexp_full_match(trim(typed, :white_space), '#?[0-9]{1,18}(\.0)?')
    ]))
    FROM lines
)
SELECT kind, number, len(list_distinct(flatten(list(ids)))) AS consultations,
    count(*) AS invoice_lines, sum(amount) AS amount, min(list_min(ids)) AS first_consultation_id,
    max(list_max(ids)) AS last_consultation_id
FROM quoted
GROUP BY kind, number
HAVING len(list_reduce(list(ids), lambda common, more: list_intersect(common, more))) = 0
