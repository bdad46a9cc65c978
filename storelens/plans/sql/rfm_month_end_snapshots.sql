WITH @CTES,
c AS (SELECT * FROM clean_rows WHERE customer_id IS NOT NULL),
months AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(date)) AS DATE),
                                         CAST(date_trunc('month', max(date)) AS DATE), INTERVAL 1 MONTH)) AS m FROM c)
),
snap AS (
    SELECT m.month_end, c.customer_id,
        CAST(datediff('day', max(c.date), m.month_end) + 1 AS INTEGER) AS recency,
        count(*) AS frequency,
        sum(CAST(round(c.revenue * 100) AS BIGINT)) / 100.0 AS monetary
    FROM months m JOIN c ON c.date <= m.month_end
    GROUP BY m.month_end, c.customer_id
),
edges AS (
    SELECT month_end,
        quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
        quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fe,
        quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
    FROM snap GROUP BY month_end
),
scored AS (
    SELECT s.*,
        CAST(5 - (CAST(e.re[1] < s.recency AS INTEGER) + CAST(e.re[2] < s.recency AS INTEGER) + CAST(e.re[3] < s.recency AS INTEGER) + CAST(e.re[4] < s.recency AS INTEGER)) AS INTEGER) AS R,
        CAST(1 + (CAST(e.fe[1] < s.frequency AS INTEGER) + CAST(e.fe[2] < s.frequency AS INTEGER) + CAST(e.fe[3] < s.frequency AS INTEGER) + CAST(e.fe[4] < s.frequency AS INTEGER)) AS INTEGER) AS F,
        CAST(1 + (CAST(e.me[1] < s.monetary AS INTEGER) + CAST(e.me[2] < s.monetary AS INTEGER) + CAST(e.me[3] < s.monetary AS INTEGER) + CAST(e.me[4] < s.monetary AS INTEGER)) AS INTEGER) AS M
    FROM snap s JOIN edges e ON s.month_end = e.month_end
)
SELECT month_end, customer_id, recency, frequency, monetary, R, F, M, CAST(R + F + M AS INTEGER) AS rfm_total FROM scored
