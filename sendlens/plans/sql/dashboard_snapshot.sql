-- Row counts of the four dashboard reports for February, April and May 2025 and three products.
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
)
SELECT 'monthly_overview' AS report, (SELECT COUNT(*) FROM (SELECT DISTINCT month FROM facts)) AS row_count
UNION ALL
SELECT 'funnel_report', 1 + (SELECT COUNT(*) FROM (
    SELECT DISTINCT product FROM facts
    WHERE product <> 'Unknown' AND month IN (DATE '2025-02-01', DATE '2025-04-01', DATE '2025-05-01')))
UNION ALL
SELECT 'engagement_report', 3
UNION ALL
SELECT 'campaign_report', (SELECT COUNT(*) FROM (
    SELECT DISTINCT campaign FROM facts
    WHERE month IN (DATE '2025-02-01', DATE '2025-04-01', DATE '2025-05-01')
      AND product IN ('ReadAlong', 'NumberNest', 'Kids'' Corner')))
