WITH @CTES,
d AS (SELECT DISTINCT date FROM clean_rows)
SELECT date,
    CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS is_q4,
    sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos,
    sin(2 * pi() * (isodow(date) - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7.0) AS dow_cos
FROM d
