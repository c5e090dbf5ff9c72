-- Covered and used cards per employer.
-- reads: consultation_current, consultation_payloads
WITH cards AS (
    SELECT DISTINCT corporate_id AS employer, member_code AS card
    FROM insured_member
    JOIN assigned_plan ON id = assigned_plan_id
    WHERE member_code <> ''
), uses AS (
    SELECT member_code AS used_card
    FROM consultation_current
    JOIN consultation_payloads USING (consultation_id)
    WHERE consultation_status = 'COMPLETED'
)
SELECT id AS corporate_id, name AS corporate_name, count(DISTINCT card) AS covered_cards,
    count(DISTINCT used_card) AS active_cards, count(used_card) AS consultations,
    active_cards / nullif(covered_cards, 0) AS utilisation
FROM org_unit
LEFT JOIN cards ON employer = id
LEFT JOIN uses ON used_card = card
WHERE kind = 'corporate'
GROUP BY id, name
