-- The payers and employers behind each member card.
SELECT DISTINCT card.member_code, card.payor_code,
    (SELECT name FROM org_unit WHERE id = plan.payor_id) AS payor_name,
    (SELECT name FROM org_unit WHERE id = plan.corporate_id) AS corporate_name
FROM insured_member card
LEFT JOIN assigned_plan plan ON plan.id = card.assigned_plan_id
