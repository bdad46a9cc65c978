WITH @CTES,
x AS (SELECT CAST(age AS DOUBLE) AS v FROM current_shoppers WHERE age IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM x),
c AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((x.v - b.lo) * 25 / (b.hi - b.lo)) AS BIGINT) + 1, 25) END AS bin,
        count(*) AS n
    FROM x CROSS JOIN b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 25) AS lower,
    b.lo + g.bin * ((b.hi - b.lo) / 25) AS upper, coalesce(c.n, 0) AS count
FROM b CROSS JOIN (SELECT unnest(generate_series(1, 25)) AS bin) g LEFT JOIN c ON c.bin = g.bin
