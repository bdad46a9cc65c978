WITH @CTES,
d AS (
    SELECT p.category, c.date, sum(CAST(round(c.revenue * 100) AS BIGINT)) / 100.0 AS revenue, sum(c.quantity) AS units
    FROM clean_rows c JOIN canon_products p ON c.product_id = p.product_id
    WHERE p.category IS NOT NULL GROUP BY p.category, c.date
)
SELECT category, date, revenue, CAST(units AS BIGINT) AS units,
    CASE WHEN count(*) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS rolling_7d,
    CASE WHEN count(*) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS rolling_30d
FROM d
WINDOW w7 AS (PARTITION BY category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY category ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
