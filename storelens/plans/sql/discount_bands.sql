WITH @CTES,
banded AS (
    SELECT CASE WHEN discount >= 0 AND discount <= 0.01 THEN '0%'
                WHEN discount > 0.01 AND discount <= 0.06 THEN '1-5%'
                WHEN discount > 0.06 AND discount <= 0.11 THEN '6-10%'
                WHEN discount > 0.11 AND discount <= 0.16 THEN '11-15%'
                WHEN discount > 0.16 AND discount <= 0.21 THEN '16-20%' END AS band, revenue
    FROM clean_rows
),
bands AS (SELECT unnest(['0%', '1-5%', '6-10%', '11-15%', '16-20%']) AS band)
SELECT b.band, count(x.band) AS rows,
    (sum(CAST(round(x.revenue * 100) AS BIGINT)) / 100.0) / nullif(count(x.revenue), 0) AS avg_revenue
FROM bands b LEFT JOIN banded x ON x.band = b.band
GROUP BY b.band
