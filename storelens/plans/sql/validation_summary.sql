WITH p AS (
    SELECT
        count(*) FILTER (WHERE revenue <= 0) AS rv, count(*) FILTER (WHERE revenue IS NULL) AS rn,
        count(*) FILTER (WHERE quantity <= 0) AS qv, count(*) FILTER (WHERE quantity IS NULL) AS qn,
        count(*) FILTER (WHERE unit_price <= 0) AS uv, count(*) FILTER (WHERE unit_price IS NULL) AS un,
        count(*) FILTER (WHERE discount < 0 OR discount > 1) AS dv, count(*) FILTER (WHERE discount IS NULL) AS dn,
        count(*) FILTER (WHERE date NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31') AS tv,
        count(*) - count(DISTINCT transaction_id) AS idv,
        count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR date IS NULL
            OR quantity IS NULL OR unit_price IS NULL OR discount IS NULL OR revenue IS NULL OR channel IS NULL
            OR loaded_at IS NULL) AS incomplete
    FROM purchases
),
s AS (
    SELECT count(*) FILTER (WHERE age < 18 OR age > 100) AS av, count(*) FILTER (WHERE age IS NULL) AS an,
        count(*) - count(DISTINCT customer_id) AS idv,
        count(*) FILTER (WHERE customer_id IS NULL OR age IS NULL OR gender IS NULL OR region IS NULL
            OR join_date IS NULL OR loyalty_tier IS NULL OR updated_at IS NULL) AS incomplete
    FROM shoppers
),
pr AS (
    SELECT count(*) FILTER (WHERE price <= cost) AS mv, count(*) FILTER (WHERE price IS NULL OR cost IS NULL) AS mn,
        count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL OR price IS NULL
            OR cost IS NULL) AS incomplete
    FROM products
),
st AS (
    SELECT count(*) FILTER (WHERE stock_on_hand < 0) AS sv, count(*) FILTER (WHERE stock_on_hand IS NULL) AS sn,
        count(*) FILTER (WHERE lead_time_days <= 0) AS lv, count(*) FILTER (WHERE lead_time_days IS NULL) AS ln,
        count(*) FILTER (WHERE product_id IS NULL OR stock_on_hand IS NULL OR reorder_point IS NULL
            OR lead_time_days IS NULL OR warehouse_location IS NULL) AS incomplete
    FROM stock_levels
),
oc AS (SELECT count(*) AS v FROM purchases WHERE customer_id IS NULL
        OR customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)),
op AS (SELECT count(*) AS v FROM purchases WHERE product_id IS NULL
        OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
checks AS (
    SELECT unnest([
        p.incomplete = 0, s.incomplete = 0, pr.incomplete = 0, st.incomplete = 0,
        p.rv = 0 AND p.rn = 0, p.qv = 0 AND p.qn = 0, p.uv = 0 AND p.un = 0, p.dv = 0 AND p.dn = 0, p.tv = 0,
        s.av = 0 AND s.an = 0, pr.mv = 0 AND pr.mn = 0, st.sv = 0 AND st.sn = 0, st.lv = 0 AND st.ln = 0,
        p.idv = 0, s.idv = 0, oc.v = 0, op.v = 0]) AS ok
    FROM p, s, pr, st, oc, op
)
SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed,
    CAST(0 AS BIGINT) AS warned, count(*) FILTER (WHERE NOT ok) = 0 AS ready
FROM checks
