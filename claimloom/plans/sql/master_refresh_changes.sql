-- The consultations that source rows dated from 2024-09-01 on add to the master table or change.
-- reads: master_table
WITH earlier AS (
    WITH consultation AS (
        FROM main.consultation WHERE ingest_date < DATE '2024-09-01'
    ), discharge AS (
        FROM main.discharge WHERE coalesce(consultation_date < DATE '2024-09-01', true)
    ), invoice_line AS (
        FROM main.invoice_line WHERE coalesce(invoice_date < DATE '2024-09-01', true)
    )
    FROM (:statement_of(master_table))
), old_cells AS (
    FROM (SELECT consultation_id AS id, COLUMNS(*)::VARCHAR FROM earlier)
    UNPIVOT INCLUDE NULLS (old_value FOR heading IN (COLUMNS(* EXCLUDE (id))))
), new_cells AS (
    FROM (SELECT consultation_id AS id, COLUMNS(*)::VARCHAR FROM master_table)
    UNPIVOT INCLUDE NULLS (new_value FOR heading IN (COLUMNS(* EXCLUDE (id))))
), differences AS (
    SELECT id AS consultation_id, string_agg(heading, ',' ORDER BY heading) AS changed_columns
    FROM old_cells
    JOIN new_cells USING (id, heading)
    WHERE old_value IS DISTINCT FROM new_value
    GROUP BY id
)
SELECT consultation_id, if(changed_columns IS NULL, 'added', 'changed') AS change_type,
    changed_columns, earlier.claim_amount_new AS old_amount, later.claim_amount_new AS new_amount
FROM master_table later
LEFT JOIN earlier USING (consultation_id)
LEFT JOIN differences USING (consultation_id)
WHERE earlier.consultation_id IS NULL OR changed_columns IS NOT NULL
