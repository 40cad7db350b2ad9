-- Each active day counts for the last contact 1 to 7 days before it.
WITH contacts AS (
    SELECT p.product, m.sendout_name AS campaign, m.customer_external_id AS user_id, m.dispatched_at
    FROM message_log m
    JOIN account_products p ON m.business_id = p.business_id
    WHERE p.product <> 'Unknown' AND m.delivered IS NOT NULL
      AND m.customer_external_id IS NOT NULL AND m.dispatched_at IS NOT NULL
), days AS (
    SELECT DISTINCT user_phone AS user_id, product, CAST(activity_date AS DATE) AS day
    FROM user_activity
    WHERE user_phone IS NOT NULL AND product IS NOT NULL AND activity_date IS NOT NULL
), ranked AS (
    SELECT d.user_id, d.product, d.day, c.campaign,
           row_number() OVER (PARTITION BY d.user_id, d.product, d.day
                              ORDER BY c.dispatched_at DESC, c.campaign ASC NULLS LAST) AS place
    FROM days d
    JOIN contacts c ON c.user_id = d.user_id AND c.product = d.product
     AND d.day - CAST(c.dispatched_at AS DATE) BETWEEN 1 AND 7
), credited AS (
    SELECT product, campaign, count(*) AS credited_days, count(DISTINCT user_id) AS credited_users
    FROM ranked WHERE place = 1 GROUP BY ALL
), sent AS (
    SELECT product, campaign, count(*) AS contacts FROM contacts GROUP BY ALL
)
SELECT s.product, s.campaign, s.contacts,
       COALESCE(c.credited_days, 0) AS credited_days,
       COALESCE(c.credited_users, 0) AS credited_users,
       s.contacts * CAST(0.010328 AS DOUBLE) / c.credited_days AS cost_per_day
FROM sent s
LEFT JOIN credited c ON s.product = c.product AND s.campaign IS NOT DISTINCT FROM c.campaign
