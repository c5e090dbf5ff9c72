-- Rules from one or two diagnoses to another, found by listing every combination.
-- reads: consultation_diagnoses
WITH premises AS (
    SELECT consultation_id, [icdx] AS given FROM consultation_diagnoses
    UNION ALL
    SELECT consultation_id, [a.icdx, b.icdx]
    FROM consultation_diagnoses a
    JOIN consultation_diagnoses b USING (consultation_id)
    WHERE a.icdx < b.icdx
), rules AS (
    SELECT given, icdx AS implied_code, with_given, with_implied, count(*) AS baskets,
        (SELECT count(DISTINCT consultation_id) FROM consultation_diagnoses) AS all_baskets
    FROM (SELECT *, count(*) OVER (PARTITION BY given) AS with_given FROM premises)
    JOIN (SELECT *, count(*) OVER (PARTITION BY icdx) AS with_implied FROM consultation_diagnoses)
        USING (consultation_id)
    WHERE NOT list_contains(given, icdx)
    GROUP BY given, icdx, with_given, with_implied
)
SELECT array_to_string(given, ',') AS given_codes, implied_code, baskets,
    baskets / with_given AS confidence, confidence / (with_implied / all_baskets) AS lift
FROM rules
WHERE baskets >= 5 AND baskets * 1000 >= all_baskets AND baskets * 5 >= with_given
