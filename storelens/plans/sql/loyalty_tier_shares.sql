WITH @CTES,
t AS (
    SELECT CASE lower(trim(loyalty_tier)) WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
        WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' ELSE 'Unknown' END AS loyalty_tier
    FROM current_shoppers
)
SELECT loyalty_tier, count(*) AS customers, count(*) / (SELECT count(*) FROM t) * 100 AS pct FROM t GROUP BY 1
