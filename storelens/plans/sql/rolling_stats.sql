WITH @CTES,
d AS (SELECT date, sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue FROM clean_rows GROUP BY date)
SELECT date, revenue,
    CASE WHEN count(*) OVER w = 30 THEN avg(revenue) OVER w END AS rolling_mean,
    CASE WHEN count(*) OVER w = 30 THEN stddev_samp(revenue) OVER w END AS rolling_std
FROM d
WINDOW w AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
