-- The distinct discharges under their current consultation id.
-- reads: trusted_legacy_ids
SELECT coalesce(current_id, consultation_id) AS consultation_id, consultation_id AS own_id,
    feed.* EXCLUDE (consultation_id),
    coalesce(rx_fee_rx_excess, 0)::DECIMAL(19, 2) + coalesce(consult_fee_consult_excess, 0)
        AS amount
FROM (SELECT DISTINCT * FROM discharge) feed
LEFT JOIN trusted_legacy_ids ON legacy_id = old_consultation_id
