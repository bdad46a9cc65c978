WITH @CTES,
x AS (
    SELECT last_day(CAST(date_trunc('quarter', date) AS DATE) + INTERVAL 2 MONTH) AS quarter_end,
        CASE WHEN lower(trim(channel)) = 'online' THEN 'Online'
             WHEN lower(trim(channel)) IN ('in-store', 'in store') THEN 'In-Store' END AS ch,
        CAST(round(revenue * 100) AS BIGINT) AS cents
    FROM clean_rows
)
SELECT CAST(quarter_end AS DATE) AS quarter_end,
    coalesce(sum(cents) FILTER (WHERE ch = 'Online'), 0) / 100.0 AS online,
    coalesce(sum(cents) FILTER (WHERE ch = 'In-Store'), 0) / 100.0 AS in_store
FROM x WHERE ch IS NOT NULL GROUP BY 1
