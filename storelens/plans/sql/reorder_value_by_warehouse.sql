WITH @CTES
SELECT coalesce(regexp_replace(upper(trim(s.warehouse_location)), ' +', '-', 'g'), 'UNKNOWN') AS warehouse,
    count(*) AS products, count(*) FILTER (WHERE r.recommended_order > 0) AS reorder_products,
    sum(CAST(round(r.recommended_order * p.cost * 100) AS BIGINT)) / 100.0 AS order_value
FROM recs r LEFT JOIN current_stock s ON r.product_id = s.product_id LEFT JOIN products p ON r.product_id = p.product_id
GROUP BY 1
