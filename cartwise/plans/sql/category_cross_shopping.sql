WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
hc AS (SELECT DISTINCT t.household, dp.commodity FROM t JOIN dp ON dp.upc = t.upc),
s AS (SELECT commodity, count(*) AS n FROM hc GROUP BY commodity),
p AS (
  SELECT a.commodity AS commodity_1, b.commodity AS commodity_2, count(*) AS both_households
  FROM hc a JOIN hc b ON a.household = b.household
   AND ((a.commodity IS NULL AND b.commodity IS NOT NULL) OR a.commodity < b.commodity)
  GROUP BY 1, 2)
SELECT p.commodity_1, p.commodity_2, p.both_households, s1.n AS shoppers_1, s2.n AS shoppers_2,
       CAST((2 * CAST(p.both_households AS HUGEINT) * 10000 + s1.n) // (2 * s1.n) AS DOUBLE) / 100 AS share_of_1,
       CAST((2 * CAST(p.both_households AS HUGEINT) * 10000 + s2.n) // (2 * s2.n) AS DOUBLE) / 100 AS share_of_2
FROM p
JOIN s s1 ON s1.commodity IS NOT DISTINCT FROM p.commodity_1
JOIN s s2 ON s2.commodity IS NOT DISTINCT FROM p.commodity_2
