SELECT transaction_id, count(*) AS rows, count(DISTINCT loaded_at) AS versions,
    count(DISTINCT (customer_id, product_id, date, quantity, unit_price, discount, revenue, channel, loaded_at)) = 1 AS identical,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM purchases
GROUP BY transaction_id
HAVING count(*) > 1
