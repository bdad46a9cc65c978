WITH @CTES,
clean AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS month, revenue FROM clean_rows
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size
    FROM (SELECT customer_id, min(month) AS cohort_month FROM clean WHERE customer_id IS NOT NULL GROUP BY 1) GROUP BY 1
), months AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(cohort_month, (SELECT max(month) FROM clean), INTERVAL 1 MONTH))::DATE AS month
    FROM sizes
), buyers AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM clean WHERE customer_id IS NOT NULL
), active AS (
    SELECT cohort_month, month, count(DISTINCT customer_id) AS active, sum(revenue) AS revenue FROM buyers GROUP BY 1, 2
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size * 100.0 AS retention_pct, coalesce(revenue, 0.0) AS revenue
FROM months LEFT JOIN active USING (cohort_month, month)
