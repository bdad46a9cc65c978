WITH @CTES
SELECT product_id, product_name, category, stock_on_hand, daily_demand, days_of_stock, safety_stock, "EOQ",
    recommended_order, stock_status
FROM recs WHERE lower(trim(regexp_replace(category, ' +', ' ', 'g'))) = 'home & kitchen'
