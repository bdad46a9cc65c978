WITH @CTES
SELECT date, sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue, count(*) AS transactions
FROM current_purchases
WHERE coalesce(revenue > 0 AND quantity > 0, false)
GROUP BY date
