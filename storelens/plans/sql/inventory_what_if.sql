WITH @CTES,
x AS (
    SELECT s.scenario_id, r.product_id, r.stock_on_hand, r.safety_stock,
        r.daily_demand * (1.0 + s.demand_surge_pct / 100.0) AS adj_daily_demand,
        coalesce(r.lead_time_days, 7) + s.extra_lead_days AS lead
    FROM recs r CROSS JOIN scenarios s
),
y AS (
    SELECT *, CAST(round_even(adj_daily_demand * lead + safety_stock, 0) AS BIGINT) AS adj_reorder_point,
        CAST(round_even(stock_on_hand / greatest(adj_daily_demand, 0.01), 0) AS BIGINT) AS adj_days_of_stock
    FROM x
)
SELECT scenario_id, product_id, adj_daily_demand, adj_days_of_stock, adj_reorder_point,
    CASE WHEN stock_on_hand IS NULL OR adj_reorder_point IS NULL THEN NULL
         WHEN stock_on_hand <= adj_reorder_point THEN 'NOW Critical' ELSE 'Still OK' END AS adj_status
FROM y
