WITH @CTES
SELECT (SELECT count(*) FROM purchases) AS raw_rows, (SELECT count(*) FROM current_purchases) AS current_rows,
    (SELECT count(*) FROM clean_rows) AS clean_rows,
    (SELECT count(*) FROM purchases) - (SELECT count(*) FROM clean_rows) AS rows_removed
