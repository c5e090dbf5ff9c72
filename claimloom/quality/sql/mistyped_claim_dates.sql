-- Feed dates that lie before their consultation, with the likely slip and a repair.
-- reads: rebased_claims, dated_consultations
WITH early AS (
    SELECT DISTINCT feed, consultation_id, coalesce(consultation_date, invoice_date) AS stated_date,
        local_day AS visit_day
    FROM rebased_claims
    JOIN dated_consultations USING (consultation_id)
    WHERE stated_date < visit_day
), repaired AS (
    SELECT *, (
        SELECT min((stated_date + to_years(n::INT))::DATE) FROM range(100) shifts(n)
        WHERE stated_date <> DATE '1970-01-01'
            AND (stated_date + to_years(n::INT))::DATE - visit_day BETWEEN 0 AND 120
    ) AS proposed_date
    FROM early
)
SELECT *, CASE WHEN stated_date = DATE '1970-01-01' THEN 'empty_cell'
    WHEN proposed_date IS NULL THEN 'other' ELSE 'wrong_year' END AS slip
FROM repaired
