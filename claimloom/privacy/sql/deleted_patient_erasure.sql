-- The rows of five sources and six derived tables before and after deleted patients are erased.
-- reads: payload_fields, refreshed_row_counts
WITH versions AS (
    SELECT id, profile_code,
        patient_profile_id IS NOT NULL
            AND patient_profile_id NOT IN (SELECT id FROM patient_profile) AS orphaned
    FROM consultation
    LEFT JOIN payload_fields ON payload = patient_profile_data
), retired AS (
    SELECT profile_code FROM versions WHERE orphaned AND profile_code <> ''
    EXCEPT SELECT code FROM patient_profile
), erased AS (
    SELECT id AS erased_id, old_consult_id AS erased_legacy_id
    FROM consultation
    WHERE id IN (SELECT id FROM versions WHERE orphaned OR profile_code IN (FROM retired))
), earlier AS (
    SELECT table_name, row_count AS rows_before FROM refreshed_row_counts
    UNION ALL FROM (:statement_of(erasable_row_counts))
), later AS (
    WITH consultation AS (
        FROM main.consultation ANTI JOIN erased ON id = erased_id
    ), discharge AS (
        FROM main.discharge
        ANTI JOIN erased own ON consultation_id = own.erased_id
        ANTI JOIN erased legacy ON old_consultation_id = legacy.erased_legacy_id
    ), invoice_line AS (
        FROM main.invoice_line
        ANTI JOIN erased own ON consult_id = own.erased_id
        ANTI JOIN erased legacy ON old_consult_id = legacy.erased_legacy_id
    ), consult_order_map AS (
        FROM main.consult_order_map
        ANTI JOIN erased own ON consultation_id = own.erased_id
        ANTI JOIN erased legacy ON old_consult_id = legacy.erased_legacy_id
    ), prescription AS (
        FROM main.prescription ANTI JOIN erased ON consult_id = erased_id
    )
    SELECT table_name, row_count AS rows_after FROM (:statement_of(refreshed_row_counts))
    UNION ALL FROM (:statement_of(erasable_row_counts))
)
FROM earlier JOIN later USING (table_name)
