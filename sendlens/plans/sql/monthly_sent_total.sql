-- Messages per calendar month of the log, before any product join.
SELECT CAST(date_trunc('month', dispatched_at) AS DATE) AS month, COUNT(*) AS total_sent
FROM message_log
GROUP BY 1
