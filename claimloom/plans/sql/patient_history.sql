-- Each patient's first completed consultation, their number, and its bucket.
-- reads: consult_and_order
SELECT DISTINCT profile_id, first_trx_date, max_trx, consult_per_user
FROM consult_and_order
WHERE max_trx IS NOT NULL
