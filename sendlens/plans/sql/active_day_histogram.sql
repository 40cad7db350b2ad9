-- Messaged users per month, product and number of active days.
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
days AS (
    SELECT user_phone AS user_id,
           CAST(date_trunc('month', activity_date) AS DATE) AS month,
           product,
           COUNT(DISTINCT CAST(activity_date AS DATE)) AS days
    FROM user_activity
    GROUP BY 1, 2, 3
),
k AS (SELECT DISTINCT user_id, month, product FROM facts WHERE user_id IS NOT NULL)
SELECT k.month, k.product, COALESCE(d.days, 0) AS days, COUNT(*) AS users
FROM k LEFT JOIN days d ON k.user_id = d.user_id AND k.month = d.month AND k.product = d.product
GROUP BY 1, 2, 3
