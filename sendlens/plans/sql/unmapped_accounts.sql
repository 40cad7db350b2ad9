-- Accounts whose messages get product 'Unknown', with the reason and volume.
WITH a AS (
    SELECT business_id, COUNT(*) AS messages, MIN(dispatched_at) AS first_sent, MAX(dispatched_at) AS last_sent
    FROM message_log GROUP BY 1
),
m AS (SELECT business_id, COUNT(*) AS n, COUNT(product) AS products FROM account_products GROUP BY 1),
r AS (
    SELECT a.*, CASE WHEN a.business_id IS NULL THEN 'null_account'
                     WHEN m.n IS NULL THEN 'no_mapping'
                     WHEN m.products = 0 THEN 'null_product' END AS reason
    FROM a LEFT JOIN m ON a.business_id = m.business_id
)
SELECT business_id, reason, messages, first_sent, last_sent FROM r WHERE reason IS NOT NULL
