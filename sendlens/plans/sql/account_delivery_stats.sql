-- Per account and month of the raw log: messages, deliveries, rate and distinct recipients.
SELECT business_id, CAST(date_trunc('month', dispatched_at) AS DATE) AS month,
       COUNT(*) AS messages, COUNT(delivered) AS delivered,
       ROUND(100.0::DOUBLE * COUNT(delivered) / COUNT(*), 1) AS delivery_rate,
       COUNT(DISTINCT customer_external_id) AS recipients
FROM message_log
GROUP BY 1, 2
