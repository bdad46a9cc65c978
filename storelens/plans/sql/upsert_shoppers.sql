WITH @CTES
SELECT customer_id, age, gender, region, join_date, loyalty_tier, updated_at FROM current_shoppers
