-- The scalars that the jobs read from each distinct payload that is a valid JSON object.
WITH payloads AS (
    SELECT insurance_data AS payload FROM consultation
    UNION
    SELECT patient_profile_data FROM consultation
), parsed AS (
    SELECT payload, CASE WHEN json_valid(payload) THEN payload END AS document FROM payloads
)
SELECT payload,
    json_value(document, '$.total') ->> '$' AS total,
    json_value(document, '$.member_code') ->> '$' AS member_code,
    json_value(document, '$.name') ->> '$' AS name,
    json_value(document, '$.profile_code') ->> '$' AS profile_code
FROM parsed
WHERE json_type(document) = 'OBJECT'
