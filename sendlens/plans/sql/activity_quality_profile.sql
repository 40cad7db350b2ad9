-- Per activity month: rows, NULLs, odd phones, unmapped products, repeats and users.
WITH mp AS (SELECT DISTINCT product FROM account_products WHERE product IS NOT NULL),
a AS (
    SELECT u.*, CAST(date_trunc('month', u.activity_date) AS DATE) AS month, mp.product IS NOT NULL AS mapped
    FROM user_activity u LEFT JOIN mp ON u.product = mp.product
),
d AS (SELECT month, COUNT(*) AS n FROM (SELECT DISTINCT month, user_phone, product, activity_date FROM a) GROUP BY 1)
SELECT a.month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE user_phone IS NULL) AS null_user,
       COUNT(*) FILTER (WHERE product IS NULL) AS null_product,
       COUNT(*) FILTER (WHERE user_phone IS NOT NULL AND NOT regexp_full_match(user_phone, '\+[0-9]+')) AS odd_phone,
       COUNT(*) FILTER (WHERE product IS NOT NULL AND NOT mapped) AS unknown_product,
       COUNT(*) - MAX(d.n) AS repeated_rows,
       COUNT(DISTINCT user_phone) AS users
FROM a JOIN d ON a.month IS NOT DISTINCT FROM d.month
GROUP BY 1
