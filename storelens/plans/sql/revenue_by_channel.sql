WITH @CTES,
per AS (
    SELECT CASE WHEN lower(trim(channel)) = 'online' THEN 'Online'
                WHEN lower(trim(channel)) IN ('in-store', 'in store') THEN 'In-Store' ELSE 'Unknown' END AS channel,
        sum(CAST(round(revenue * 100) AS BIGINT)) AS cents
    FROM clean_rows GROUP BY 1
)
SELECT channel, cents / 100.0 AS revenue, cents / (SELECT sum(cents) FROM per) * 100 AS share FROM per
