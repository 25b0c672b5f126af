WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc),
g AS (
  SELECT day, commodity, count(DISTINCT household) AS h, count(*) FILTER (WHERE coupon = 1) AS c1,
         count(*) FILTER (WHERE coupon = 0) AS c0, count(*) AS n
  FROM j GROUP BY day, commodity)
SELECT day, commodity AS category, h AS total_households, c1 AS total_couponed, c0 AS total_non_couponed,
       CAST((2 * CAST(c1 AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS coupon_rate,
       CAST((2 * CAST(c0 AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS without_coupon_rate
FROM g
