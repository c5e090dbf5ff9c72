-- The repaired codes of each distinct diagnosis list; unusable tokens give null.
-- reads: diagnosis_tokens
WITH parts AS (
    SELECT typed, coalesce(repaired, raw_token) AS token,
        translate(unnest(string_split(token, ',')), '.[]/\', '') AS part
    FROM diagnosis_tokens
    LEFT JOIN code_repair USING (raw_token)
)
SELECT typed,
    CASE WHEN length(part) BETWEEN 3 AND 6
        AND regexp_matches(token, '[A-Za-z]') AND regexp_matches(token, '[0-9]')
        THEN part END AS code
FROM parts
