-- Accounts with two or more mapping rows, their products and the fact rows the repeats add.
WITH c AS (
    SELECT business_id, COUNT(*) AS mapping_rows,
           COALESCE(list_sort(list(DISTINCT product) FILTER (WHERE product IS NOT NULL)), []) AS products
    FROM account_products
    GROUP BY 1
    HAVING COUNT(*) >= 2
),
m AS (SELECT business_id, COUNT(*) AS messages FROM message_log GROUP BY 1)
SELECT c.business_id, c.mapping_rows, c.products, CAST(len(c.products) AS BIGINT) AS distinct_products,
       COALESCE(m.messages, 0) AS messages, COALESCE(m.messages, 0) * (c.mapping_rows - 1) AS extra_facts
FROM c LEFT JOIN m ON c.business_id IS NOT DISTINCT FROM m.business_id
