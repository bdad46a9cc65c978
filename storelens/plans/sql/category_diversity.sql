WITH @CTES
SELECT c.customer_id, count(DISTINCT p.category) AS category_diversity
FROM clean_rows c JOIN canon_products p ON c.product_id = p.product_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id
