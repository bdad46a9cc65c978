WITH @CTES,
d AS (SELECT date, sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue FROM clean_rows GROUP BY date)
SELECT date, revenue,
    CASE WHEN count(*) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS rolling_7d,
    CASE WHEN count(*) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS rolling_30d,
    CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
    CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM d
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
