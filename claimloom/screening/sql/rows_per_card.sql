-- The exact number of loaded consultation rows that quote each card.
-- reads: payload_fields
SELECT member_code, count(*) AS exact_rows
FROM consultation
JOIN payload_fields ON payload = insurance_data
WHERE member_code <> ''
GROUP BY member_code
