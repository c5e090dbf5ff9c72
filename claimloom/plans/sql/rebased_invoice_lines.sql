-- The distinct invoice lines under their current consultation id.
-- reads: trusted_legacy_ids
SELECT coalesce(current_id, consult_id) AS consultation_id, feed.*,
    coalesce(approve_konsul, 0)::DECIMAL(19, 2) + coalesce(approve_obat, 0) AS amount
FROM (SELECT DISTINCT * FROM invoice_line) feed
LEFT JOIN trusted_legacy_ids ON legacy_id = old_consult_id
