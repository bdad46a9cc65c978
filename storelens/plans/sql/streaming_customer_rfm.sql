WITH @CTES
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS frequency,
    sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS monetary
FROM clean_rows WHERE customer_id IS NOT NULL
GROUP BY customer_id
