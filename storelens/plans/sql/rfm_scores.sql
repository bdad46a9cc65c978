WITH @CTES,
ref AS (SELECT max(date) AS d FROM clean_rows),
base AS (
    SELECT customer_id,
        CAST(datediff('day', max(date), (SELECT d FROM ref)) + 1 AS INTEGER) AS recency,
        count(*) AS frequency,
        sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS monetary
    FROM clean_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
),
edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
           quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fe,
           quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
    FROM base
),
scored AS (
    SELECT b.*,
        CAST(5 - (CAST(e.re[1] < b.recency AS INTEGER) + CAST(e.re[2] < b.recency AS INTEGER) + CAST(e.re[3] < b.recency AS INTEGER) + CAST(e.re[4] < b.recency AS INTEGER)) AS INTEGER) AS R,
        CAST(1 + (CAST(e.fe[1] < b.frequency AS INTEGER) + CAST(e.fe[2] < b.frequency AS INTEGER) + CAST(e.fe[3] < b.frequency AS INTEGER) + CAST(e.fe[4] < b.frequency AS INTEGER)) AS INTEGER) AS F,
        CAST(1 + (CAST(e.me[1] < b.monetary AS INTEGER) + CAST(e.me[2] < b.monetary AS INTEGER) + CAST(e.me[3] < b.monetary AS INTEGER) + CAST(e.me[4] < b.monetary AS INTEGER)) AS INTEGER) AS M
    FROM base b CROSS JOIN edges e
)
SELECT customer_id, recency, frequency, monetary, R, F, M,
    CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS rfm_score,
    CAST(R + F + M AS INTEGER) AS rfm_total
FROM scored
