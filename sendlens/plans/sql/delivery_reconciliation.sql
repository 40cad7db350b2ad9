-- Computed monthly counts beside the reported figures, for every month found anywhere.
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
fm AS (SELECT month, COUNT(*) AS cs, COUNT(*) FILTER (WHERE delivered) AS cd FROM facts GROUP BY 1),
lm AS (SELECT CAST(date_trunc('month', dispatched_at) AS DATE) AS month, COUNT(*) AS ls FROM message_log GROUP BY 1),
keys AS (SELECT month FROM fm UNION SELECT month FROM lm UNION SELECT month FROM delivery_overrides
         UNION SELECT month FROM sent_totals)
SELECT k.month, COALESCE(fm.cs, 0) AS computed_sent, COALESCE(fm.cd, 0) AS computed_delivered,
       COALESCE(lm.ls, 0) AS logged_sent, o.delivered AS override_delivered, t.total_sent,
       o.delivered - COALESCE(fm.cd, 0) AS delivered_gap
FROM keys k
LEFT JOIN fm ON fm.month IS NOT DISTINCT FROM k.month
LEFT JOIN lm ON lm.month IS NOT DISTINCT FROM k.month
LEFT JOIN delivery_overrides o ON o.month IS NOT DISTINCT FROM k.month
LEFT JOIN (SELECT DISTINCT month, total_sent FROM sent_totals) t ON t.month IS NOT DISTINCT FROM k.month
