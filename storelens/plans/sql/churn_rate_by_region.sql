WITH @CTES,
x AS (
    SELECT l.churned, CASE lower(trim(s.region)) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South'
        WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' ELSE 'Unknown' END AS region
    FROM churn_cohort l LEFT JOIN current_shoppers s ON l.customer_id = s.customer_id
)
SELECT region, count(*) AS cohort, CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) * 100 AS churn_rate_pct
FROM x GROUP BY region
