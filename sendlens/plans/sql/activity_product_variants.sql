-- Activity products matching no mapped product exactly, with the one they probably mean.
WITH mp AS (SELECT DISTINCT product FROM account_products WHERE product IS NOT NULL),
c AS (SELECT lower(trim(product)) AS norm, COUNT(*) AS n, MAX(product) AS product FROM mp GROUP BY 1),
u AS (SELECT product, COUNT(*) AS rows FROM user_activity WHERE product IS NOT NULL GROUP BY 1)
SELECT u.product, u.rows, CASE WHEN c.n = 1 THEN c.product END AS canonical
FROM u LEFT JOIN c ON lower(trim(u.product)) = c.norm
WHERE u.product NOT IN (SELECT product FROM mp)
