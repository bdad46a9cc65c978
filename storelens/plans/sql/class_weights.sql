WITH @CTES,
t AS (SELECT * FROM churn_split WHERE split = 'train'),
c AS (SELECT count(*) FILTER (WHERE churned = 0) AS neg, count(*) FILTER (WHERE churned = 1) AS pos FROM t)
SELECT t.customer_id, t.churned, CASE WHEN t.churned = 1 THEN c.neg / c.pos ELSE 1.0 END AS weight
FROM t CROSS JOIN c
