-- Row counts of the four marts a full build writes.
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
    SELECT f.user_id, f.month, f.product, COUNT(*) AS nudges,
           bool_or(f.delivered) AS any_delivered,
           bool_or(COALESCE(f.clicks > 0, false)) AS any_clicked
    FROM facts f
    GROUP BY 1, 2, 3
),
profile AS (
    SELECT u.*, COALESCE(d.days, 0) AS days,
           CASE WHEN COALESCE(d.days, 0) = 0 THEN '0' WHEN d.days <= 10 THEN '1-10' ELSE '>10' END AS active_bucket,
           CASE WHEN u.nudges <= 4 THEN 'low' WHEN u.nudges <= 10 THEN 'med' ELSE 'high' END AS freq_band
    FROM per_user u
    LEFT JOIN days d ON u.user_id = d.user_id AND u.month = d.month AND u.product = d.product
)
SELECT 'monthly_metrics' AS mart, (SELECT COUNT(*) FROM (SELECT DISTINCT month FROM facts)) AS row_count
UNION ALL
SELECT 'funnel_by_product', (SELECT COUNT(*) FROM (SELECT DISTINCT month, product FROM facts WHERE product <> 'Unknown'))
UNION ALL
SELECT 'nudge_vs_activity', (SELECT COUNT(*) FROM (SELECT DISTINCT month, product, active_bucket FROM profile))
UNION ALL
SELECT 'campaign_perf', (SELECT COUNT(*) FROM (SELECT DISTINCT month, product, campaign FROM facts))
