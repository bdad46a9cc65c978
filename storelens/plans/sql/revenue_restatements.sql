WITH @CTES,
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS sale_month
    FROM clean_rows
),
reports AS (
    SELECT last_day(CAST(unnest(generate_series(date_trunc('month', (SELECT min(date) FROM clean_rows)),
        date_trunc('month', (SELECT max(loaded_at) FROM purchases)), INTERVAL 1 MONTH)) AS DATE)) AS report_date
),
known AS (  -- the latest row of each transaction as of each report
    SELECT r.report_date, p.* FROM reports r JOIN purchases p ON CAST(p.loaded_at AS DATE) <= r.report_date
    QUALIFY row_number() OVER (PARTITION BY r.report_date, p.transaction_id ORDER BY p.loaded_at DESC) = 1
),
sums AS (
    SELECT report_date, CAST(date_trunc('month', date) AS DATE) AS sale_month,
        sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue, count(*) AS transactions
    FROM known WHERE revenue > 0 AND quantity > 0 AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
    GROUP BY ALL
),
filled AS (
    SELECT m.sale_month, r.report_date, coalesce(s.revenue, 0.0) AS revenue, coalesce(s.transactions, 0) AS transactions
    FROM months m JOIN reports r ON r.report_date >= m.sale_month
    LEFT JOIN sums s ON s.sale_month = m.sale_month AND s.report_date = r.report_date
)
SELECT sale_month, report_date, revenue, transactions,
    revenue / nullif(last_value(revenue) OVER (PARTITION BY sale_month ORDER BY report_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS final_pct
FROM filled
