-- Whether each consultation led to a prescription, an order and a successful claim.
-- reads: consult_and_order
SELECT consultation_id, rx_flag, order_flag, success_flag FROM consult_and_order
