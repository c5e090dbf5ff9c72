-- Billed medicine that was not prescribed, not ordered or not delivered.
-- reads: latest_claim
WITH counted AS (
    SELECT consultation_id, invoice_id, invoice_rx_fee,
        (SELECT count(*) FROM prescription WHERE consult_id = claim.consultation_id)
            AS prescriptions,
        (
            SELECT count(DISTINCT order_id) FROM consult_order_map link
            WHERE link.consultation_id = claim.consultation_id
        ) AS placed_orders,
        (
            SELECT count(DISTINCT order_id) FROM consult_order_map link
            JOIN medicine_order ON id = order_id
            WHERE link.consultation_id = claim.consultation_id
                AND upper(trim(order_status, :white_space)) = 'DELIVERED'
        ) AS delivered_orders
    FROM latest_claim claim
    WHERE invoice_rx_fee > 0 AND consultation_id IN (SELECT id FROM consultation)
)
SELECT *, CASE 0 WHEN prescriptions THEN 'not_prescribed' WHEN placed_orders THEN 'not_ordered'
    WHEN delivered_orders THEN 'not_delivered' END AS finding
FROM counted
WHERE finding IS NOT NULL
