-- Repeated, null and dangling rows behind every link from a source table that has rows.
WITH pointers AS (
    SELECT 'consultation' AS source_table, row_number() OVER (PARTITION BY t) > 1 AS is_repeat,
        unnest(['department_id', 'patient_profile_id']) AS source_column,
        unnest([department_id, patient_profile_id]) AS value, unnest(['unit', 'profile']) AS target
    FROM consultation t
    UNION ALL
    SELECT 'discharge', row_number() OVER (PARTITION BY t) > 1,
        unnest(['consultation_id', 'old_consultation_id']),
        unnest([consultation_id, old_consultation_id]), unnest(['visit', 'legacy'])
    FROM discharge t
    UNION ALL
    SELECT 'invoice_line', row_number() OVER (PARTITION BY t) > 1,
        unnest(['consult_id', 'old_consult_id']), unnest([consult_id, old_consult_id]),
        unnest(['visit', 'legacy'])
    FROM invoice_line t
    UNION ALL
    SELECT 'consult_order_map', row_number() OVER (PARTITION BY t) > 1,
        unnest(['consultation_id', 'order_id']), unnest([consultation_id, order_id]),
        unnest(['visit', 'order'])
    FROM consult_order_map t
    UNION ALL
    SELECT 'assigned_plan', row_number() OVER (PARTITION BY t) > 1,
        unnest(['payor_id', 'corporate_id']), unnest([payor_id, corporate_id]), 'unit'
    FROM assigned_plan t
    UNION ALL
    SELECT 'prescription', row_number() OVER (PARTITION BY t) > 1, 'consult_id', consult_id, 'visit'
    FROM prescription t
    UNION ALL
    SELECT 'insured_member', row_number() OVER (PARTITION BY t) > 1, 'assigned_plan_id',
        assigned_plan_id, 'plan'
    FROM insured_member t
), targets AS (
    SELECT 'unit' AS kind, id FROM org_unit
    UNION SELECT 'profile', id FROM patient_profile
    UNION SELECT 'visit', id FROM consultation
    UNION SELECT 'legacy', old_consult_id FROM consultation
    UNION SELECT 'order', id FROM medicine_order
    UNION SELECT 'plan', id FROM assigned_plan
)
SELECT source_table, source_column, count(*) AS row_count,
    count(*) FILTER (is_repeat) AS repeated_rows, count(*) - count(value) AS null_rows,
    count(value) - count(id) AS dangling_rows
FROM pointers
LEFT JOIN targets ON kind = target AND id = value
GROUP BY ALL
