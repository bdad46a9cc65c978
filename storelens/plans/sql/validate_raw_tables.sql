WITH p AS (
    SELECT
        count(*) FILTER (WHERE revenue <= 0) AS rv, count(*) FILTER (WHERE revenue IS NULL) AS rn,
        count(*) FILTER (WHERE quantity <= 0) AS qv, count(*) FILTER (WHERE quantity IS NULL) AS qn,
        count(*) FILTER (WHERE unit_price <= 0) AS uv, count(*) FILTER (WHERE unit_price IS NULL) AS un,
        count(*) FILTER (WHERE discount < 0 OR discount > 1) AS dv, count(*) FILTER (WHERE discount IS NULL) AS dn,
        count(*) FILTER (WHERE date NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31') AS tv,
        count(*) - count(DISTINCT transaction_id) AS idv,
        count(*) * 10 - count(transaction_id) - count(customer_id) - count(product_id) - count(date) - count(quantity)
            - count(unit_price) - count(discount) - count(revenue) - count(channel) - count(loaded_at) AS incomplete_cells
    FROM purchases
),
s AS (
    SELECT count(*) FILTER (WHERE age < 18 OR age > 100) AS av, count(*) FILTER (WHERE age IS NULL) AS an,
        count(*) - count(DISTINCT customer_id) AS idv,
        count(*) * 7 - count(customer_id) - count(age) - count(gender) - count(region) - count(join_date)
            - count(loyalty_tier) - count(updated_at) AS incomplete_cells
    FROM shoppers
),
pr AS (
    SELECT count(*) FILTER (WHERE price <= cost) AS mv, count(*) FILTER (WHERE price IS NULL OR cost IS NULL) AS mn,
        count(*) * 5 - count(product_id) - count(product_name) - count(category) - count(price) - count(cost) AS incomplete_cells
    FROM products
),
st AS (
    SELECT count(*) FILTER (WHERE stock_on_hand < 0) AS sv, count(*) FILTER (WHERE stock_on_hand IS NULL) AS sn,
        count(*) FILTER (WHERE lead_time_days <= 0) AS lv, count(*) FILTER (WHERE lead_time_days IS NULL) AS ln,
        count(*) * 5 - count(product_id) - count(stock_on_hand) - count(reorder_point) - count(lead_time_days)
            - count(warehouse_location) AS incomplete_cells
    FROM stock_levels
),
oc AS (SELECT count(*) AS v FROM purchases WHERE customer_id IS NULL
        OR customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)),
op AS (SELECT count(*) AS v FROM purchases WHERE product_id IS NULL
        OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
checks AS (
    SELECT unnest([
        {'check': 'sales_complete', 'v': p.incomplete_cells, 'n': 0},
        {'check': 'customers_complete', 'v': s.incomplete_cells, 'n': 0},
        {'check': 'products_complete', 'v': pr.incomplete_cells, 'n': 0},
        {'check': 'inventory_complete', 'v': st.incomplete_cells, 'n': 0},
        {'check': 'sales_revenue_positive', 'v': p.rv, 'n': p.rn},
        {'check': 'sales_quantity_positive', 'v': p.qv, 'n': p.qn},
        {'check': 'sales_unit_price_positive', 'v': p.uv, 'n': p.un},
        {'check': 'sales_discount_in_range', 'v': p.dv, 'n': p.dn},
        {'check': 'sales_date_in_range', 'v': p.tv, 'n': 0},
        {'check': 'customers_age_in_range', 'v': s.av, 'n': s.an},
        {'check': 'products_price_above_cost', 'v': pr.mv, 'n': pr.mn},
        {'check': 'inventory_stock_non_negative', 'v': st.sv, 'n': st.sn},
        {'check': 'inventory_lead_time_positive', 'v': st.lv, 'n': st.ln},
        {'check': 'sales_transaction_id_unique', 'v': p.idv, 'n': 0},
        {'check': 'customers_id_unique', 'v': s.idv, 'n': 0},
        {'check': 'sales_customer_known', 'v': oc.v, 'n': 0},
        {'check': 'sales_product_known', 'v': op.v, 'n': 0}]) AS c
    FROM p, s, pr, st, oc, op
)
SELECT c['check'] AS "check",
    CASE WHEN c['v'] = 0 AND c['n'] = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    CAST(c['v'] AS BIGINT) AS violations,
    'violations=' || CAST(c['v'] AS VARCHAR) || CASE WHEN c['n'] > 0 THEN '; nulls=' || CAST(c['n'] AS VARCHAR) ELSE '' END AS detail
FROM checks
