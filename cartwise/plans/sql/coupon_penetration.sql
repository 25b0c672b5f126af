WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
used AS (SELECT count(DISTINCT household) AS n FROM t WHERE coupon = 1),
alls AS (SELECT count(DISTINCT household) AS d FROM t)
SELECT CASE WHEN d = 0 THEN NULL ELSE CAST((2 * CAST(n AS HUGEINT) * 100000 + d) // (2 * d) AS DOUBLE) / 1000 END AS percent_households_used_coupons
FROM used, alls
