-- Per export month and send month: messages and the largest lag in days.
SELECT CAST(date_trunc('month', dispatch_date) AS DATE) AS export_month,
       CAST(date_trunc('month', dispatched_at) AS DATE) AS send_month,
       COUNT(*) AS messages,
       CAST(MAX(dispatch_date - CAST(dispatched_at AS DATE)) AS INTEGER) AS max_lag_days
FROM message_log
GROUP BY 1, 2
