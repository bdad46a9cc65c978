WITH @CTES,
c AS (
    SELECT CASE lower(regexp_replace(trim(category), ' +', ' ', 'g'))
            WHEN 'electronics' THEN 'Electronics' WHEN 'clothing' THEN 'Clothing'
            WHEN 'groceries' THEN 'Groceries' WHEN 'home & kitchen' THEN 'Home & Kitchen'
            WHEN 'sports' THEN 'Sports' ELSE trim(category) END AS category, days_of_stock
    FROM recs
)
SELECT category, quantile_cont(days_of_stock, 0.5) AS median_days, quantile_cont(days_of_stock, 0.5) < 30 AS below_minimum
FROM c GROUP BY category
