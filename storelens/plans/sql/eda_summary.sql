WITH @CTES,
head AS (
    SELECT sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS rev, count(revenue) AS rev_n, count(*) AS transactions,
        count(DISTINCT customer_id) AS customers, avg(discount) AS disc
    FROM current_purchases
),
per_cat AS (
    SELECT p.category, sum(CAST(round(c.revenue * 100) AS BIGINT)) AS cents
    FROM current_purchases c JOIN canon_products p ON c.product_id = p.product_id
    WHERE p.category IS NOT NULL GROUP BY p.category
),
top AS (SELECT category FROM per_cat WHERE cents IS NOT NULL ORDER BY cents DESC, category LIMIT 1)
SELECT round_even(rev, 2) AS total_revenue, round_even(rev / rev_n, 2) AS avg_order_value, transactions, customers,
    (SELECT category FROM top) AS top_category, round_even(disc * 100, 1) AS avg_discount_pct
FROM head
