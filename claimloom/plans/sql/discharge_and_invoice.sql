-- Insurers' decisions paired with the invoice lines of the same consultation.
-- reads: rebased_discharges, rebased_invoice_lines
SELECT DISTINCT
    consultation_id,
    coalesce(billed.invoice_date, decided.consultation_date) AS invoice_date,
    decided.rx_fee_ops_admin AS rx_total_ops,
    decided.rx_fee_rx_excess AS rx_approved_price,
    decided.consult_fee_ops AS consult_total_ops,
    decided.consult_fee_consult_excess AS consult_approved_price,
    decided.coshare,
    decided.status_discharge,
    decided.consultation_date,
    decided.corporate_name,
    decided.payor_name,
    billed.claim_id AS invoice_claim_id,
    billed.order_id AS invoice_order_id,
    billed.order_id_2 AS invoice_order_id2,
    billed.approve_konsul AS invoice_consult_fee,
    billed.approve_obat AS invoice_rx_fee,
    billed.invoice AS invoice_id,
    billed.final_status,
    coalesce(billed.icdx, decided.icdx) AS icdx,
    coalesce(billed.corporate, decided.corporate_name) AS invoice_corporate,
    billed.payor AS insurance_name
FROM rebased_discharges decided
FULL JOIN rebased_invoice_lines billed USING (consultation_id)
