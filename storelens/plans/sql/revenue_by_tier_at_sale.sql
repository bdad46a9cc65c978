WITH @CTES,
held AS (
    SELECT c.transaction_id, c.customer_id, c.date, c.revenue, s.loyalty_tier
    FROM clean_rows c LEFT JOIN (SELECT DISTINCT * FROM shoppers) s
      ON s.customer_id = c.customer_id AND s.updated_at::DATE <= c.date
    QUALIFY row_number() OVER (PARTITION BY c.transaction_id ORDER BY s.updated_at DESC NULLS LAST) = 1
)
SELECT date_trunc('month', date)::DATE AS month_start,
       CASE lower(trim(loyalty_tier)) WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
            WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' ELSE 'Unknown' END AS tier,
       sum(revenue) AS revenue, count(*) AS transactions, count(DISTINCT customer_id) AS customers
FROM held GROUP BY 1, 2
