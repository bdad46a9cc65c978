SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows,
    count(*) FILTER (WHERE revenue IS NULL OR revenue <= 0) AS bad_revenue,
    count(*) FILTER (WHERE quantity <= 0) AS bad_quantity,
    count(*) FILTER (WHERE discount IS NULL OR discount < 0 OR discount > 1) AS bad_discount,
    count(*) FILTER (WHERE date NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31') AS bad_date,
    count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
    count(*) FILTER (WHERE datediff('day', date, CAST(loaded_at AS DATE)) > 2) AS late_rows
FROM purchases GROUP BY 1
