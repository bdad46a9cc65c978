WITH @CTES,
cols AS (SELECT unnest(['quantity', 'unit_price', 'discount', 'revenue']) AS c),
long AS (
    SELECT row_number() OVER () AS rid, CAST(quantity AS DOUBLE) AS quantity, unit_price, discount, revenue FROM cleaned_sales
),
pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM cols a CROSS JOIN cols b),
vals AS (
    SELECT p.col_a, p.col_b,
        CASE p.col_a WHEN 'quantity' THEN l.quantity WHEN 'unit_price' THEN l.unit_price WHEN 'discount' THEN l.discount ELSE l.revenue END AS x,
        CASE p.col_b WHEN 'quantity' THEN l.quantity WHEN 'unit_price' THEN l.unit_price WHEN 'discount' THEN l.discount ELSE l.revenue END AS y
    FROM pairs p CROSS JOIN long l
)
SELECT col_a, col_b,
    CASE WHEN var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
          AND var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
         THEN CASE WHEN col_a = col_b THEN 1.0 ELSE corr(x, y) END END AS corr
FROM vals GROUP BY col_a, col_b
