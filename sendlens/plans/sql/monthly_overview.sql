-- Reported delivered volume and double-precision costs per month of the facts, ascending.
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
months AS (SELECT DISTINCT month FROM facts),
j AS (
    SELECT m.month, COALESCE(o.delivered, 0) AS delivered, t.total_sent
    FROM months m
    LEFT JOIN delivery_overrides o ON m.month = o.month
    LEFT JOIN sent_totals t ON m.month = t.month
)
SELECT month, strftime(month, '%b %y') AS label, delivered,
       CAST(round_even(delivered::DOUBLE * 0.96::DOUBLE * 0.0107::DOUBLE
                       + delivered::DOUBLE * 0.04::DOUBLE * 0.0014::DOUBLE, 0) AS BIGINT) AS channel_cost,
       CAST(round_even(delivered::DOUBLE * 0.90::DOUBLE * 0.0123::DOUBLE + 500.0::DOUBLE, 0) AS BIGINT) AS platform_cost,
       COALESCE(total_sent, delivered) AS sent_total
FROM j
ORDER BY month ASC NULLS LAST
