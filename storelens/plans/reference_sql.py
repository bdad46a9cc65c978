"""Reference SQL (DuckDB dialect) stating what jobs return, used to test them.

Each ``sql/<job>.sql`` file holds one statement over views named after the raw
tables (``purchases``, ``shoppers``, ``products``, ``stock_levels``,
``scenarios``).  The marker ``@CTES`` expands to the shared definitions of
current, clean and cleaned rows below, so every statement is self-contained.
"""

from __future__ import annotations

from importlib import resources

# Shared DuckDB definitions: current rows, clean rows, cleaned sales, current shoppers.
COMMON_CTES = """
current_purchases AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS _rn
        FROM purchases) WHERE _rn = 1
),
clean_rows AS (
    SELECT * FROM current_purchases
    WHERE coalesce(revenue > 0 AND quantity > 0
                   AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31', false)
),
price_cap AS (SELECT quantile_cont(unit_price, 0.995) AS cap FROM clean_rows),
cleaned_sales AS (
    SELECT c.* REPLACE (CASE WHEN c.unit_price > p.cap THEN p.cap ELSE c.unit_price END AS unit_price)
    FROM clean_rows c CROSS JOIN price_cap p
),
current_shoppers AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS _rn
        FROM shoppers WHERE customer_id IS NOT NULL) WHERE _rn = 1
),
canon_products AS (
    SELECT product_id, product_name, price, cost,
        CASE lower(regexp_replace(trim(category), ' +', ' ', 'g'))
            WHEN 'electronics' THEN 'Electronics' WHEN 'clothing' THEN 'Clothing'
            WHEN 'groceries' THEN 'Groceries' WHEN 'home & kitchen' THEN 'Home & Kitchen'
            WHEN 'sports' THEN 'Sports' ELSE trim(category) END AS category
    FROM products
),
current_stock AS (SELECT DISTINCT ON (product_id) * FROM stock_levels),
demand AS (
    SELECT product_id, sum(quantity) AS annual_units, coalesce(stddev_samp(quantity), 0.0) AS demand_std
    FROM clean_rows WHERE date >= (SELECT max(date) FROM clean_rows) - INTERVAL 365 DAY
    GROUP BY product_id
),
plan_base AS (
    SELECT s.product_id, p.product_name, p.category, s.stock_on_hand, s.lead_time_days, p.cost,
        coalesce(d.annual_units, 0) AS annual_units, coalesce(d.demand_std, 0.0) AS demand_std,
        coalesce(d.annual_units, 0) / 365.0 AS daily_demand
    FROM current_stock s JOIN products p ON s.product_id = p.product_id
    LEFT JOIN demand d ON s.product_id = d.product_id
),
plan_calc AS (
    SELECT *,
        CAST(round_even(sqrt(1000.0 * annual_units / CASE WHEN cost IS NULL THEN NULL ELSE greatest(0.2 * cost, 1.0) END), 0) AS BIGINT) AS eoq,
        CAST(round_even(1.65 * demand_std * sqrt(lead_time_days), 0) AS BIGINT) AS safety
    FROM plan_base
),
recommendations AS (
    SELECT product_id, product_name, category, stock_on_hand, daily_demand, lead_time_days, cost,
        CAST(round_even(daily_demand * lead_time_days + safety, 0) AS BIGINT) AS reorder_point_calc,
        safety AS safety_stock, eoq AS "EOQ",
        CAST(round_even(stock_on_hand / greatest(daily_demand, 0.01), 0) AS BIGINT) AS days_of_stock
    FROM plan_calc
),
recs AS (
    SELECT product_id, product_name, category, stock_on_hand, daily_demand, reorder_point_calc, safety_stock, "EOQ",
        CASE WHEN stock_on_hand IS NULL OR reorder_point_calc IS NULL OR "EOQ" IS NULL THEN NULL
             WHEN stock_on_hand <= reorder_point_calc THEN "EOQ" ELSE 0 END AS recommended_order,
        days_of_stock,
        CASE WHEN stock_on_hand IS NULL OR safety_stock IS NULL OR reorder_point_calc IS NULL OR "EOQ" IS NULL THEN NULL
             WHEN stock_on_hand <= safety_stock THEN 'Critical - Order Now'
             WHEN stock_on_hand <= reorder_point_calc THEN 'Reorder Soon'
             WHEN stock_on_hand > 1.5 * "EOQ" THEN 'Overstocked' ELSE 'Healthy' END AS stock_status,
        lead_time_days, cost
    FROM recommendations
),
churn_cohort AS (
    SELECT customer_id,
        CAST(CASE WHEN bool_or(date >= (SELECT max(date) FROM clean_rows) - INTERVAL 90 DAY) THEN 0 ELSE 1 END AS INTEGER) AS churned
    FROM clean_rows WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING bool_or(date >= (SELECT max(date) FROM clean_rows) - INTERVAL 180 DAY
                   AND date < (SELECT max(date) FROM clean_rows) - INTERVAL 90 DAY)
),
churn_split AS (
    SELECT customer_id, churned,
        CASE WHEN row_number() OVER (PARTITION BY churned ORDER BY md5('42:' || customer_id), customer_id)
                  <= floor(0.2 * count(*) OVER (PARTITION BY churned) + 0.5) THEN 'test' ELSE 'train' END AS split
    FROM churn_cohort
)
"""


def reference_sql(name: str) -> str:
    """The reference statement of job ``name`` with shared definitions expanded."""
    text = resources.files("storelens.plans").joinpath("sql", f"{name}.sql").read_text()
    return text.replace("@CTES", COMMON_CTES.strip())


def available() -> list[str]:
    folder = resources.files("storelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
