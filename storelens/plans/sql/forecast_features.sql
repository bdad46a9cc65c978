WITH @CTES,
d AS (SELECT date, sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0 AS revenue FROM clean_rows GROUP BY date),
f AS (
    SELECT date, ln(1 + revenue) AS y,
    lag(ln(1 + revenue), 1) OVER w AS lag_1,
    lag(ln(1 + revenue), 7) OVER w AS lag_7,
    lag(ln(1 + revenue), 14) OVER w AS lag_14,
    lag(ln(1 + revenue), 21) OVER w AS lag_21,
    lag(ln(1 + revenue), 28) OVER w AS lag_28,
    lag(ln(1 + revenue), 30) OVER w AS lag_30,
    CASE WHEN count(*) OVER w7 = 7 THEN avg(ln(1 + revenue)) OVER w7 END AS roll_mean_7,
    CASE WHEN count(*) OVER w14 = 14 THEN avg(ln(1 + revenue)) OVER w14 END AS roll_mean_14,
    CASE WHEN count(*) OVER w30 = 30 THEN avg(ln(1 + revenue)) OVER w30 END AS roll_mean_30,
    CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(ln(1 + revenue)) OVER w7 END AS roll_std_7,
    CASE WHEN count(*) OVER w14 = 14 THEN stddev_samp(ln(1 + revenue)) OVER w14 END AS roll_std_14,
    CASE WHEN count(*) OVER w30 = 30 THEN stddev_samp(ln(1 + revenue)) OVER w30 END AS roll_std_30
    FROM d
    WINDOW w AS (ORDER BY date),
       w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w30 AS (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
ff AS (
    SELECT *,
        CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
        CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS is_q4,
        sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos,
        sin(2 * pi() * (isodow(date) - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7.0) AS dow_cos
    FROM f WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_21 IS NOT NULL AND lag_28 IS NOT NULL AND lag_30 IS NOT NULL AND roll_mean_7 IS NOT NULL AND roll_mean_14 IS NOT NULL AND roll_mean_30 IS NOT NULL AND roll_std_7 IS NOT NULL AND roll_std_14 IS NOT NULL AND roll_std_30 IS NOT NULL
)
SELECT date, y, lag_1, lag_7, lag_14, lag_21, lag_28, lag_30, roll_mean_7, roll_mean_14, roll_mean_30, roll_std_7, roll_std_14, roll_std_30, is_weekend, is_q4, month_sin, month_cos, dow_sin, dow_cos FROM ff
