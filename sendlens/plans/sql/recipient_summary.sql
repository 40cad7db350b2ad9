-- Per recipient over the whole log: volume, deliveries, months, campaigns, accounts and span.
SELECT customer_external_id AS user_id, COUNT(*) AS messages, COUNT(delivered) AS delivered,
       COUNT(DISTINCT CAST(date_trunc('month', dispatched_at) AS DATE)) AS months,
       COUNT(DISTINCT sendout_name) AS campaigns, COUNT(DISTINCT business_id) AS accounts,
       MIN(dispatched_at) AS first_sent, MAX(dispatched_at) AS last_sent
FROM message_log
WHERE customer_external_id IS NOT NULL
GROUP BY 1
