WITH @CTES,
long AS (
    SELECT * FROM (UNPIVOT (SELECT 0 AS grp, date <= DATE '2024-12-31' AS base, revenue, CAST(quantity AS DOUBLE) AS quantity, discount
                            FROM clean_rows)
                   ON revenue, quantity, discount INTO NAME feature VALUE value)
    WHERE value IS NOT NULL
),
edges AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
    FROM long WHERE base GROUP BY feature
),
binned AS (
    SELECT l.grp, l.base, l.feature,
        CASE WHEN len(e.e) >= 2 AND l.value >= e.e[1] AND l.value <= e.e[len(e.e)]
             THEN least(len(list_filter(e.e, lambda x: x <= l.value)) - 1, len(e.e) - 2) END AS bin
    FROM long l JOIN edges e ON l.feature = e.feature
),
bcounts AS (SELECT feature, bin, count(*) AS cnt FROM binned WHERE base AND bin IS NOT NULL GROUP BY ALL),
ccounts AS (SELECT grp, feature, bin, count(*) AS cnt FROM binned WHERE NOT base AND bin IS NOT NULL GROUP BY ALL),
btot AS (SELECT feature, count(*) AS tot FROM long WHERE base GROUP BY ALL),
ctot AS (SELECT grp, feature, count(*) AS tot FROM long WHERE NOT base GROUP BY ALL),
spine AS (SELECT feature, unnest(generate_series(0, len(e) - 2)) AS bin FROM edges WHERE len(e) >= 2),
terms AS (
    SELECT ct.grp, ct.feature,
        ((coalesce(cc.cnt, 0) + 0.0001) / ct.tot - (coalesce(bc.cnt, 0) + 0.0001) / bt.tot)
        * ln(((coalesce(cc.cnt, 0) + 0.0001) / ct.tot) / ((coalesce(bc.cnt, 0) + 0.0001) / bt.tot)) AS t
    FROM ctot ct JOIN btot bt ON ct.feature = bt.feature
    LEFT JOIN spine s ON s.feature = ct.feature
    LEFT JOIN bcounts bc ON bc.feature = s.feature AND bc.bin = s.bin
    LEFT JOIN ccounts cc ON cc.grp IS NOT DISTINCT FROM ct.grp AND cc.feature = s.feature AND cc.bin = s.bin
),
psi AS (
    SELECT grp, feature, round_even(coalesce(sum(t), 0.0), 4) AS psi FROM terms GROUP BY ALL
),
scored AS (
    SELECT *, CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'Stable' WHEN psi < 0.25 THEN 'Monitor'
                   ELSE 'DRIFT DETECTED' END AS status
    FROM psi
)
,
means AS (
    SELECT feature, avg(value) FILTER (WHERE base) AS ref_mean, avg(value) FILTER (WHERE NOT base) AS cur_mean
    FROM long GROUP BY feature
)
,
final AS (
SELECT m.feature, s.psi, s.status, m.ref_mean, m.cur_mean,
    CASE WHEN m.ref_mean = 0 THEN NULL ELSE (m.cur_mean - m.ref_mean) / m.ref_mean * 100 END AS pct_change
FROM means m LEFT JOIN scored s ON m.feature = s.feature
)
SELECT count(*) AS features, count(*) FILTER (WHERE status = 'Stable') AS stable,
    count(*) FILTER (WHERE status = 'Monitor') AS monitor, count(*) FILTER (WHERE status = 'DRIFT DETECTED') AS drift,
    count(*) FILTER (WHERE pct_change > 5) AS rising
FROM final
