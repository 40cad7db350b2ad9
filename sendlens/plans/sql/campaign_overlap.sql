-- Pairs of campaigns by the people both reached in a month.
WITH audience AS (
    SELECT DISTINCT CAST(date_trunc('month', dispatched_at) AS DATE) AS month,
           sendout_name AS campaign, customer_external_id AS user_id
    FROM message_log
    WHERE dispatched_at IS NOT NULL AND sendout_name IS NOT NULL
      AND customer_external_id IS NOT NULL AND delivered IS NOT NULL
), sizes AS (
    SELECT month, campaign, count(*) AS users FROM audience GROUP BY ALL
), pairs AS (
    SELECT a.month, a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS shared
    FROM audience a
    JOIN audience b ON a.month = b.month AND a.user_id = b.user_id AND a.campaign < b.campaign
    GROUP BY ALL
)
SELECT p.month, p.campaign_a, p.campaign_b, a.users AS users_a, b.users AS users_b, p.shared,
       ((2000 * p.shared + least(a.users, b.users)) // (2 * least(a.users, b.users))) / 10.0 AS shared_pct
FROM pairs p
JOIN sizes a ON a.month = p.month AND a.campaign = p.campaign_a
JOIN sizes b ON b.month = p.month AND b.campaign = p.campaign_b
