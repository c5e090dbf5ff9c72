-- Days on which a doctor had three completed consultations running at once.
-- reads: dated_consultations
WITH first_outcomes AS (
    SELECT DISTINCT ON (id) id, updated_at AS ended, upper(consultation_status) AS outcome
    FROM consultation
    WHERE outcome NOT IN ('WAITING', 'ONGOING')
    ORDER BY id, updated_at, outcome <> 'COMPLETED'
), held AS (
    SELECT consultation_id, doctor_id, local_day, created_at AS began, ended
    FROM dated_consultations
    LEFT JOIN first_outcomes ON id = consultation_id AND outcome = 'COMPLETED'
        AND ended > created_at AND ended <= created_at + INTERVAL 12 HOUR
    WHERE consultation_status = 'COMPLETED'
), starts AS (
    SELECT own.*, count(other.ended) AS running
    FROM held own
    LEFT JOIN held other
        ON other.doctor_id = own.doctor_id AND other.began <= own.began AND own.began < other.ended
    GROUP BY ALL
)
SELECT doctor_id, local_day, count(*) AS consultations, count(*) - count(ended) AS without_end,
    max(running) AS most_at_once
FROM starts
GROUP BY ALL
HAVING most_at_once + without_end >= 3
