WITH @CTES
SELECT 'customer' AS kind, customer_id AS missing_id, count(*) AS rows,
    sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue, min(date) AS first_date, max(date) AS last_date
FROM clean_rows
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*), sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0, min(date), max(date)
FROM clean_rows
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
