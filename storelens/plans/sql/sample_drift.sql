WITH features AS (WITH @CTES,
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
),
halves AS (
    SELECT customer_id, recency, frequency, monetary,
        row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) <= floor(count(*) OVER () / 2) AS in_a,
        row_number() OVER (ORDER BY md5('99:' || customer_id), customer_id) <= floor(count(*) OVER () / 2) AS in_b
    FROM features
),
long AS (
    SELECT 0 AS grp, true AS base, f.feature, f.value FROM (
        UNPIVOT (SELECT CAST(recency AS DOUBLE) AS "customer.recency", CAST(frequency AS DOUBLE) AS "customer.frequency",
                        monetary AS "customer.monetary" FROM halves WHERE in_a)
        ON "customer.recency", "customer.frequency", "customer.monetary" INTO NAME feature VALUE value) f
    UNION ALL
    SELECT 0, false, f.feature, f.value FROM (
        UNPIVOT (SELECT CAST(recency AS DOUBLE) AS "customer.recency", CAST(frequency AS DOUBLE) AS "customer.frequency",
                        monetary AS "customer.monetary" FROM halves WHERE in_b)
        ON "customer.recency", "customer.frequency", "customer.monetary" INTO NAME feature VALUE value) f
),
edges AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
    FROM long WHERE base GROUP BY feature
),
binned AS (
    SELECT l.grp, l.base, l.feature,
        CASE WHEN len(e.e) >= 2 AND l.value >= e.e[1] AND l.value <= e.e[len(e.e)]
             THEN least(len(list_filter(e.e, lambda x: x <= l.value)) - 1, len(e.e) - 2) END AS bin
    FROM long l JOIN edges e ON l.feature = e.feature
),
bcounts AS (SELECT feature, bin, count(*) AS cnt FROM binned WHERE base AND bin IS NOT NULL GROUP BY ALL),
ccounts AS (SELECT grp, feature, bin, count(*) AS cnt FROM binned WHERE NOT base AND bin IS NOT NULL GROUP BY ALL),
btot AS (SELECT feature, count(*) AS tot FROM long WHERE base GROUP BY ALL),
ctot AS (SELECT grp, feature, count(*) AS tot FROM long WHERE NOT base GROUP BY ALL),
spine AS (SELECT feature, unnest(generate_series(0, len(e) - 2)) AS bin FROM edges WHERE len(e) >= 2),
terms AS (
    SELECT ct.grp, ct.feature,
        ((coalesce(cc.cnt, 0) + 0.0001) / ct.tot - (coalesce(bc.cnt, 0) + 0.0001) / bt.tot)
        * ln(((coalesce(cc.cnt, 0) + 0.0001) / ct.tot) / ((coalesce(bc.cnt, 0) + 0.0001) / bt.tot)) AS t
    FROM ctot ct JOIN btot bt ON ct.feature = bt.feature
    LEFT JOIN spine s ON s.feature = ct.feature
    LEFT JOIN bcounts bc ON bc.feature = s.feature AND bc.bin = s.bin
    LEFT JOIN ccounts cc ON cc.grp IS NOT DISTINCT FROM ct.grp AND cc.feature = s.feature AND cc.bin = s.bin
),
psi AS (
    SELECT grp, feature, round_even(coalesce(sum(t), 0.0), 4) AS psi FROM terms GROUP BY ALL
),
scored AS (
    SELECT *, CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'Stable' WHEN psi < 0.25 THEN 'Monitor'
                   ELSE 'DRIFT DETECTED' END AS status
    FROM psi
)
,
means AS (
    SELECT feature, avg(value) FILTER (WHERE base) AS ref_mean, avg(value) FILTER (WHERE NOT base) AS cur_mean
    FROM long GROUP BY feature
)
SELECT m.feature, s.psi, s.status, m.ref_mean, m.cur_mean,
    CASE WHEN m.ref_mean = 0 THEN NULL ELSE (m.cur_mean - m.ref_mean) / m.ref_mean * 100 END AS pct_change
FROM means m LEFT JOIN scored s ON m.feature = s.feature
