WITH @CTES
SELECT CAST(row_number() OVER (ORDER BY days_of_stock NULLS LAST, product_id) AS INTEGER) AS priority,
    product_id, product_name, category, stock_on_hand, days_of_stock, recommended_order, stock_status
FROM recs WHERE recommended_order > 0
