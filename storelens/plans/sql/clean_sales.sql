WITH @CTES
SELECT transaction_id, customer_id, product_id, date, quantity, unit_price, discount, revenue, channel, loaded_at
FROM cleaned_sales
