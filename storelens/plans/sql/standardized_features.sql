WITH @CTES,
ref AS (SELECT max(date) AS d FROM clean_rows),
agg AS (
    SELECT customer_id,
        CAST(datediff('day', max(date), (SELECT d FROM ref)) + 1 AS DOUBLE) AS recency,
        CAST(count(*) AS DOUBLE) AS frequency,
        sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS monetary,
        (sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0) / count(revenue) AS avg_order_value,
        avg(CASE WHEN lower(trim(channel)) = 'online' THEN 1 ELSE 0 END) AS online_ratio
    FROM clean_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
),
diversity AS (
    SELECT c.customer_id, count(DISTINCT p.category) AS category_diversity
    FROM clean_rows c JOIN canon_products p ON c.product_id = p.product_id
    WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id
),
f AS (
    SELECT a.customer_id, coalesce(a.recency, 0) AS recency, coalesce(a.frequency, 0) AS frequency,
        coalesce(a.monetary, 0) AS monetary, coalesce(a.avg_order_value, 0) AS avg_order_value,
        coalesce(a.online_ratio, 0) AS online_ratio, CAST(coalesce(d.category_diversity, 0) AS DOUBLE) AS category_diversity
    FROM agg a JOIN current_shoppers s ON a.customer_id = s.customer_id
    LEFT JOIN diversity d ON a.customer_id = d.customer_id
),
st AS (
    SELECT avg(recency) mr, stddev_pop(recency) sr, avg(frequency) mf, stddev_pop(frequency) sf,
        avg(monetary) mm, stddev_pop(monetary) sm, avg(avg_order_value) ma, stddev_pop(avg_order_value) sa,
        avg(online_ratio) mo, stddev_pop(online_ratio) so, avg(category_diversity) mc, stddev_pop(category_diversity) sc
    FROM f
)
SELECT customer_id,
    CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency,
    CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency,
    CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS monetary,
    CASE WHEN sa > 0 THEN (avg_order_value - ma) / sa ELSE 0.0 END AS avg_order_value,
    CASE WHEN so > 0 THEN (online_ratio - mo) / so ELSE 0.0 END AS online_ratio,
    CASE WHEN sc > 0 THEN (category_diversity - mc) / sc ELSE 0.0 END AS category_diversity
FROM f CROSS JOIN st
