WITH @CTES,
per AS (SELECT last_day(date) AS month_end, sum(CAST(round(revenue * 100) AS BIGINT)) AS cents FROM clean_rows GROUP BY 1),
spine AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(month_end)) AS DATE),
                                         CAST(date_trunc('month', max(month_end)) AS DATE), INTERVAL 1 MONTH)) AS m FROM per)
)
SELECT s.month_end, coalesce(p.cents, 0) / 100.0 AS revenue
FROM spine s LEFT JOIN per p ON s.month_end = p.month_end
