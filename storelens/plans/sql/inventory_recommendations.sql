WITH @CTES
SELECT product_id, product_name, category, stock_on_hand, daily_demand, reorder_point_calc, safety_stock, "EOQ",
    recommended_order, days_of_stock, stock_status
FROM recs
