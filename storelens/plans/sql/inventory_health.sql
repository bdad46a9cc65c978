WITH @CTES
SELECT r.stock_status, count(*) AS products,
    coalesce(sum(CAST(round(r.recommended_order * p.cost * 100) AS BIGINT)) / 100.0, 0.0) AS order_value
FROM recs r LEFT JOIN products p ON r.product_id = p.product_id
GROUP BY r.stock_status
