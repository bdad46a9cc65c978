WITH RECURSIVE @CTES,
start AS (SELECT CAST(max(date) - INTERVAL 365 DAY AS DATE) AS day0 FROM clean_rows),
earlier AS (
    SELECT product_id, sum(quantity) AS units, coalesce(stddev_samp(quantity), 0.0) AS deviation
    FROM clean_rows, start WHERE date BETWEEN day0 - INTERVAL 365 DAY AND day0 GROUP BY product_id
),
planned AS (
    SELECT s.product_id, greatest(s.lead_time_days, 1) AS wait,
        CAST(round_even(coalesce(e.units, 0) / 365.0 * s.lead_time_days
            + round_even(1.65 * coalesce(e.deviation, 0.0) * sqrt(s.lead_time_days), 0), 0) AS BIGINT) AS reorder_point,
        CAST(round_even(sqrt(1000.0 * coalesce(e.units, 0) / greatest(0.2 * p.cost, 1.0)), 0) AS BIGINT) AS order_quantity
    FROM current_stock s JOIN products p ON s.product_id = p.product_id LEFT JOIN earlier e ON s.product_id = e.product_id
    WHERE p.cost IS NOT NULL AND s.lead_time_days >= 0
),
sold AS (
    SELECT product_id, CAST(date - day0 AS INTEGER) AS day, CAST(sum(quantity) AS BIGINT) AS units
    FROM clean_rows, start WHERE date > day0 GROUP BY ALL
),
daily_units AS (  -- one row per product and day
    SELECT product_id, d.day, coalesce(s.units, 0) AS units
    FROM planned CROSS JOIN (SELECT CAST(unnest(range(1, 366)) AS INTEGER) AS day) d LEFT JOIN sold s USING (product_id, day)
),
replay AS (
    SELECT product_id, 0 AS day, reorder_point + order_quantity AS stock, CAST([] AS INTEGER[]) AS due,
        CAST(0 AS BIGINT) AS units, CAST(0 AS BIGINT) AS lost, 0 AS ordered
    FROM planned
    UNION ALL
    SELECT product_id, day, stock, CASE WHEN ordered = 1 THEN list_append(due, CAST(day + wait AS INTEGER)) ELSE due END, units, lost, ordered
    FROM (
        SELECT *, CASE WHEN order_quantity > 0 AND stock + len(due) * order_quantity <= reorder_point THEN 1 ELSE 0 END AS ordered
        FROM (
            SELECT product_id, day, wait, reorder_point, order_quantity, greatest(held - units, 0) AS stock, due, units,
                greatest(units - held, 0) AS lost
            FROM (
                SELECT r.product_id, d.day, p.wait, p.reorder_point, p.order_quantity, d.units,
                    r.stock + len(list_filter(r.due, lambda x: x = d.day)) * p.order_quantity AS held,
                    list_filter(r.due, lambda x: x > d.day) AS due
                FROM replay r JOIN planned p ON r.product_id = p.product_id JOIN daily_units d ON d.product_id = r.product_id AND d.day = r.day + 1
            )
        )
    )
)
SELECT r.product_id, p.reorder_point, p.order_quantity, CAST(sum(units) AS BIGINT) AS demand_units, CAST(sum(lost) AS BIGINT) AS lost_units,
    CAST(count(*) FILTER (lost > 0) AS INTEGER) AS stockout_days, CAST(sum(ordered) AS INTEGER) AS orders,
    arg_max(stock, day) AS closing_stock,
    CASE WHEN sum(units) > 0 THEN (sum(units) - sum(lost)) / sum(units) * 100 END AS service_pct,
    CASE WHEN sum(units) > 0 THEN (sum(units) - sum(lost)) / sum(units) * 100 >= 95 END AS target_met
FROM replay r JOIN planned p ON r.product_id = p.product_id GROUP BY ALL
