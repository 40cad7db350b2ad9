-- One profile row per messaged non-NULL user, month and product.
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
per_user AS (
    SELECT user_id, month, product, COUNT(*) AS messages,
           COUNT(*) FILTER (WHERE delivered) AS delivered_messages,
           SUM(clicks) AS clicks
    FROM facts
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT u.user_id, u.month, u.product, u.messages, u.delivered_messages, u.clicks,
       COALESCE(d.days, 0) AS days,
       CASE WHEN COALESCE(d.days, 0) = 0 THEN '0' WHEN d.days <= 10 THEN '1-10' ELSE '>10' END AS active_bucket,
       CASE WHEN u.messages <= 4 THEN 'low' WHEN u.messages <= 10 THEN 'med' ELSE 'high' END AS freq_band
FROM per_user u
LEFT JOIN days d ON u.user_id = d.user_id AND u.month = d.month AND u.product = d.product
