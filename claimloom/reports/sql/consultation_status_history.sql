-- Each consultation's status periods.
WITH states AS (
    SELECT DISTINCT ON (id, updated_at) id, updated_at, consultation_status FROM consultation
    ORDER BY id, updated_at, ingest_date DESC, consultation_status NULLS FIRST
), changes AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1
        OR consultation_status IS DISTINCT FROM lag(consultation_status) OVER history
)
SELECT id AS consultation_id, (row_number() OVER history)::INT AS period_no, consultation_status,
    updated_at AS valid_from, lead(updated_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY updated_at)
