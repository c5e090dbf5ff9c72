-- Weeks in which a diagnosis has three times its mean cases of the eight weeks before.
-- reads: consultation_diagnoses, dated_consultations
WITH weekly AS (
    SELECT icdx, date_trunc('week', local_day)::DATE AS week_start, count(*) AS cases
    FROM consultation_diagnoses
    JOIN dated_consultations USING (consultation_id)
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.cases), 0)::BIGINT FROM weekly earlier
        WHERE earlier.icdx = own.icdx AND own.week_start - earlier.week_start BETWEEN 7 AND 56
    ) AS prior_cases
    FROM weekly own
)
SELECT * FROM compared
WHERE week_start >= (SELECT min(week_start) + 56 FROM weekly)
    AND cases >= 5 AND 8 * cases >= 3 * prior_cases
