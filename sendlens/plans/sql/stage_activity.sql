-- The typed activity log: calendar day and its month.
SELECT user_phone AS user_id, product, CAST(activity_date AS DATE) AS activity_date,
       CAST(date_trunc('month', activity_date) AS DATE) AS month
FROM user_activity
