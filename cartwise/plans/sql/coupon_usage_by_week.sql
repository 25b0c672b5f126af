WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
w AS (
  SELECT week, count(*) AS lines, count(*) FILTER (WHERE coupon = 1) AS coupon_lines,
         count(DISTINCT basket) AS baskets, count(DISTINCT CASE WHEN coupon = 1 THEN basket END) AS coupon_baskets,
         count(DISTINCT household) AS households, count(DISTINCT CASE WHEN coupon = 1 THEN household END) AS coupon_households
  FROM t GROUP BY week)
SELECT week, lines, coupon_lines, baskets, coupon_baskets, households, coupon_households,
       CASE WHEN baskets > 0 THEN CAST((2 * CAST(coupon_baskets AS HUGEINT) * 10000 + baskets) // (2 * baskets) AS DOUBLE) / 100 END AS coupon_basket_rate
FROM w
