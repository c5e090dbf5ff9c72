-- Flagged claims and money per insurer and month.
-- reads: successful_claims
SELECT insurer, date_trunc('month', invoice_date)::DATE AS claim_month, count(*) AS claims,
    count(*) FILTER (is_consult_in_a_day = 1) AS same_day,
    count(*) FILTER (multiple_prescription_order = 1) AS repeat_prescription,
    count(*) FILTER (multiple_icdx = 1) AS repeat_diagnosis,
    count(*) FILTER (is_flagged) AS flagged,
    avg(is_flagged::INT) AS flagged_share,
    sum(claim_amount_new) AS claim_amount,
    sum(if(is_flagged, claim_amount_new, 0)) AS flagged_amount
FROM successful_claims
GROUP BY ALL
