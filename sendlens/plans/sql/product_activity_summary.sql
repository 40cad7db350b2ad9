-- Per activity month and product: active users, user-days and users also messaged.
WITH facts AS (
    SELECT CAST(date_trunc('month', m.dispatched_at) AS DATE) AS month,
           COALESCE(p.product, 'Unknown') AS product,
           m.sendout_name AS campaign,
           m.customer_external_id AS user_id,
           m.delivered IS NOT NULL AS delivered,
           CAST(TRY_CAST(round(TRY_CAST(trim(m.button_responses) AS DOUBLE)) AS INTEGER) AS BIGINT)
             + CAST(TRY_CAST(round(TRY_CAST(trim(m.link_clicks) AS DOUBLE)) AS INTEGER) AS BIGINT) AS clicks
    FROM message_log m
    LEFT JOIN account_products p ON m.business_id = p.business_id
),
g AS (
    SELECT user_phone AS user_id, CAST(date_trunc('month', activity_date) AS DATE) AS month, product,
           COUNT(DISTINCT CAST(activity_date AS DATE)) AS days
    FROM user_activity WHERE user_phone IS NOT NULL AND product IS NOT NULL
    GROUP BY 1, 2, 3
),
k AS (SELECT DISTINCT user_id, month, product FROM facts)
SELECT g.month, g.product, COUNT(*) AS active_users, SUM(g.days) AS user_days,
       COUNT(k.user_id) AS messaged_users
FROM g LEFT JOIN k ON g.user_id = k.user_id AND g.month = k.month AND g.product = k.product
GROUP BY 1, 2
