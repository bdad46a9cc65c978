WITH @CTES,
x AS (
    SELECT s.scenario_id, r.stock_on_hand, r.safety_stock,
        r.daily_demand * (1.0 + s.demand_surge_pct / 100.0) AS adj,
        coalesce(r.lead_time_days, 7) + s.extra_lead_days AS lead
    FROM recs r CROSS JOIN scenarios s
),
y AS (
    SELECT scenario_id, stock_on_hand,
        CAST(round_even(adj * lead + safety_stock, 0) AS BIGINT) AS rop,
        CAST(round_even(stock_on_hand / greatest(adj, 0.01), 0) AS BIGINT) AS days
    FROM x
)
SELECT scenario_id, count(*) FILTER (WHERE stock_on_hand <= rop) AS at_risk, count(*) AS products,
    quantile_cont(days, 0.5) AS median_days_of_stock
FROM y GROUP BY scenario_id
