SELECT 'purchases' AS table_name, count(*) AS rows,
    CAST(count(*) * 10 - count(transaction_id) - count(customer_id) - count(product_id) - count(date) - count(quantity)
        - count(unit_price) - count(discount) - count(revenue) - count(channel) - count(loaded_at) AS BIGINT) AS missing_cells,
    min(date) AS min_date, max(date) AS max_date, CAST(NULL AS BIGINT) AS distinct_categories
FROM purchases
UNION ALL
SELECT 'shoppers', count(*),
    CAST(count(*) * 7 - count(customer_id) - count(age) - count(gender) - count(region) - count(join_date)
        - count(loyalty_tier) - count(updated_at) AS BIGINT), NULL, NULL, NULL
FROM shoppers
UNION ALL
SELECT 'products', count(*),
    CAST(count(*) * 5 - count(product_id) - count(product_name) - count(category) - count(price) - count(cost) AS BIGINT),
    NULL, NULL, count(DISTINCT lower(regexp_replace(trim(category), ' +', ' ', 'g')))
FROM products
UNION ALL
SELECT 'stock_levels', count(*),
    CAST(count(*) * 5 - count(product_id) - count(stock_on_hand) - count(reorder_point) - count(lead_time_days)
        - count(warehouse_location) AS BIGINT), NULL, NULL, NULL
FROM stock_levels
