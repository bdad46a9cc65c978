WITH @CTES
SELECT customer_id,
    (sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0) / count(revenue) AS avg_order_value,
    count(*) AS total_orders,
    avg(CASE WHEN lower(trim(channel)) = 'online' THEN 1 ELSE 0 END) AS online_ratio,
    avg(discount) AS avg_discount_used,
    CAST(datediff('day', min(date), max(date)) AS INTEGER) AS customer_lifetime_days
FROM clean_rows WHERE customer_id IS NOT NULL
GROUP BY customer_id
