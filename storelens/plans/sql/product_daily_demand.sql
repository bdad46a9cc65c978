WITH @CTES,
sold AS (
    SELECT product_id, date, sum(quantity) AS units, sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue
    FROM clean_rows WHERE product_id IN (SELECT product_id FROM products) GROUP BY ALL
),
days AS (
    SELECT product_id, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM clean_rows), INTERVAL 1 DAY)) AS DATE) AS date
    FROM sold GROUP BY product_id
),
series AS (
    SELECT d.product_id, d.date, coalesce(s.units, 0) AS units, coalesce(s.revenue, 0.0) AS revenue, s.date AS sale
    FROM days d LEFT JOIN sold s ON d.product_id = s.product_id AND d.date = s.date
)
SELECT product_id, date, CAST(units AS BIGINT) AS units, revenue,
    CASE WHEN count(*) OVER week = 7 THEN avg(units) OVER week END AS units_7d,
    CASE WHEN count(*) OVER month = 30 THEN avg(units) OVER month END AS units_30d,
    CAST(date - max(sale) OVER (PARTITION BY product_id ORDER BY date) AS INTEGER) AS days_since_sale
FROM series
WINDOW week AS (PARTITION BY product_id ORDER BY date ROWS 6 PRECEDING),
       month AS (PARTITION BY product_id ORDER BY date ROWS 29 PRECEDING)
