WITH @CTES,
ref AS (SELECT max(date) AS d FROM clean_rows),
agg AS (
    SELECT customer_id,
        CAST(datediff('day', max(date), (SELECT d FROM ref)) + 1 AS INTEGER) AS recency,
        count(*) AS frequency,
        sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS monetary,
        count(revenue) AS rev_n,
        avg(CASE WHEN lower(trim(channel)) = 'online' THEN 1 ELSE 0 END) AS online_ratio,
        avg(discount) AS avg_discount_used,
        CAST(datediff('day', min(date), max(date)) AS INTEGER) AS customer_lifetime_days
    FROM clean_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
),
edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
           quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fe,
           quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
    FROM agg
),
scored AS (
    SELECT a.*,
        CAST(5 - (CAST(e.re[1] < a.recency AS INTEGER) + CAST(e.re[2] < a.recency AS INTEGER) + CAST(e.re[3] < a.recency AS INTEGER) + CAST(e.re[4] < a.recency AS INTEGER)) AS INTEGER) AS R,
        CAST(1 + (CAST(e.fe[1] < a.frequency AS INTEGER) + CAST(e.fe[2] < a.frequency AS INTEGER) + CAST(e.fe[3] < a.frequency AS INTEGER) + CAST(e.fe[4] < a.frequency AS INTEGER)) AS INTEGER) AS F,
        CAST(1 + (CAST(e.me[1] < a.monetary AS INTEGER) + CAST(e.me[2] < a.monetary AS INTEGER) + CAST(e.me[3] < a.monetary AS INTEGER) + CAST(e.me[4] < a.monetary AS INTEGER)) AS INTEGER) AS M
    FROM agg a CROSS JOIN edges e
),
diversity AS (
    SELECT c.customer_id, count(DISTINCT p.category) AS category_diversity
    FROM clean_rows c JOIN canon_products p ON c.product_id = p.product_id
    WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id
),
joined AS (
    SELECT s.*, sh.age, sh.gender, sh.region, sh.loyalty_tier,
        coalesce(d.category_diversity, 0) AS category_diversity
    FROM scored s
    JOIN current_shoppers sh ON s.customer_id = sh.customer_id
    LEFT JOIN diversity d ON s.customer_id = d.customer_id
),
regions AS (
    SELECT region, CAST(dense_rank() OVER (ORDER BY region) - 1 AS INTEGER) AS region_enc
    FROM (SELECT DISTINCT region FROM joined WHERE region IS NOT NULL)
)
SELECT j.customer_id, j.recency, j.frequency, j.monetary, j.R, j.F, j.M,
    CAST(j.R AS VARCHAR) || CAST(j.F AS VARCHAR) || CAST(j.M AS VARCHAR) AS rfm_score,
    CAST(j.R + j.F + j.M AS INTEGER) AS rfm_total,
    j.age, j.gender, j.region, j.loyalty_tier,
    j.monetary / j.rev_n AS avg_order_value,
    j.frequency AS total_orders,
    j.online_ratio, j.avg_discount_used, j.customer_lifetime_days,
    CAST(j.category_diversity AS BIGINT) AS category_diversity,
    CAST(CASE j.gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 WHEN 'Other' THEN 2 END AS INTEGER) AS gender_enc,
    CAST(coalesce(r.region_enc, -1) AS INTEGER) AS region_enc,
    CAST(CASE j.loyalty_tier WHEN 'Bronze' THEN 0 WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Platinum' THEN 3 END AS INTEGER) AS loyalty_enc
FROM joined j LEFT JOIN regions r ON j.region = r.region
