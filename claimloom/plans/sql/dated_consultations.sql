-- The current consultations with their local calendar day and month.
-- reads: consultation_current
SELECT *,
    (make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR)::DATE AS local_day,
    date_trunc('month', local_day)::DATE AS local_month
FROM consultation_current
