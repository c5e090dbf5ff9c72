-- The master table's successful claims, each with whether any rule flags it.
-- reads: master_table
SELECT *,
    coalesce(is_consult_in_a_day, multiple_prescription_order, multiple_icdx, 0) = 1 AS is_flagged
FROM master_table
WHERE contains(lower(status_discharge), 'success')
