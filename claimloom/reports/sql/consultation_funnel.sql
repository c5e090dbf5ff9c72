-- Consultations per month and type that reach each stage.
-- reads: consult_and_order, dated_consultations
WITH reached AS (
    SELECT local_month, consultation_type,
        CASE WHEN visit.consultation_status IS DISTINCT FROM 'COMPLETED' THEN 0
            WHEN rx_flag = 0 THEN 1
            WHEN order_flag = 0 THEN 2 WHEN success_flag = 0 THEN 3 ELSE 4 END AS stage
    FROM consult_and_order visit
    JOIN dated_consultations USING (consultation_id)
)
SELECT local_month, consultation_type, count(*) AS started,
    count(*) FILTER (stage >= 1) AS completed, count(*) FILTER (stage >= 2) AS prescribed,
    count(*) FILTER (stage >= 3) AS ordered, count(*) FILTER (stage >= 4) AS claimed,
    ordered / nullif(prescribed, 0) AS order_rate
FROM reached
GROUP BY local_month, consultation_type
