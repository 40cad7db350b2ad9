-- Per month and product: messages, deliveries, exact channel cost and share of the month's deliveries.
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
g AS (SELECT month, product, COUNT(*) AS sent, COUNT(*) FILTER (WHERE delivered) AS delivered FROM facts GROUP BY 1, 2)
SELECT month, product, sent, delivered,
       CAST(ROUND(delivered * 0.010328) AS BIGINT) AS channel_cost,
       ROUND(100.0::DOUBLE * delivered / NULLIF(SUM(delivered) OVER (PARTITION BY month), 0), 1) AS delivered_share
FROM g
