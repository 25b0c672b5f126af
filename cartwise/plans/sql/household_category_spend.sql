WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc),
g AS (
  SELECT household, commodity, sum(dollar_sales) AS spend, CAST(sum(units) AS BIGINT) AS units, count(DISTINCT basket) AS baskets
  FROM j GROUP BY household, commodity),
h AS (SELECT household, sum(dollar_sales) AS total FROM j GROUP BY household)
SELECT g.household, g.commodity, CAST(g.spend AS DECIMAL(28,2)) AS spend, g.units, g.baskets,
       CASE WHEN h.total > 0 THEN CAST((2 * CAST(g.spend * 100 AS HUGEINT) * 10000 + CAST(h.total * 100 AS HUGEINT)) // (2 * CAST(h.total * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS spend_share
FROM g JOIN h USING (household)
