SELECT transaction_id, customer_id, product_id, date, quantity, unit_price, discount, revenue,
    CASE WHEN lower(trim(channel)) = 'online' THEN 'Online'
         WHEN lower(trim(channel)) IN ('in-store', 'in store') THEN 'In-Store' ELSE channel END AS channel,
    loaded_at, CAST(date_trunc('month', date) AS DATE) AS month
FROM purchases
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL AND revenue IS NOT NULL
  AND loaded_at IS NOT NULL AND quantity <> 0 AND unit_price > 0 AND discount BETWEEN 0 AND 1
  AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
