-- Distinct activity days per user, month and product.
WITH days AS (
    SELECT user_phone AS user_id,
           CAST(date_trunc('month', activity_date) AS DATE) AS month,
           product,
           COUNT(DISTINCT CAST(activity_date AS DATE)) AS days
    FROM user_activity
    GROUP BY 1, 2, 3
)
SELECT user_id, month, product, days FROM days
