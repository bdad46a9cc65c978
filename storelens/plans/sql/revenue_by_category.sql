WITH @CTES,
per AS (
    SELECT p.category, sum(CAST(round(c.revenue * 100) AS BIGINT)) AS cents
    FROM clean_rows c JOIN canon_products p ON c.product_id = p.product_id
    GROUP BY p.category
)
SELECT category, cents / 100.0 AS revenue, cents / (SELECT sum(cents) FROM per) * 100 AS share FROM per
