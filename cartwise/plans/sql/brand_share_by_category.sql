WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc),
b AS (SELECT commodity, brand, coalesce(sum(dollar_sales), 0) AS spend, count(DISTINCT household) AS households FROM j GROUP BY commodity, brand),
c AS (SELECT commodity, count(DISTINCT household) AS ch FROM j GROUP BY commodity),
cs AS (SELECT commodity, sum(spend) AS cspend FROM b GROUP BY commodity)
SELECT b.commodity, b.brand, CAST(b.spend AS DECIMAL(28,2)) AS spend, b.households,
       CASE WHEN cs.cspend > 0 THEN CAST((2 * CAST(b.spend * 100 AS HUGEINT) * 10000 + CAST(cs.cspend * 100 AS HUGEINT)) // (2 * CAST(cs.cspend * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS spend_share,
       CAST((2 * CAST(b.households AS HUGEINT) * 10000 + c.ch) // (2 * c.ch) AS DOUBLE) / 100 AS household_share
FROM b JOIN c ON b.commodity IS NOT DISTINCT FROM c.commodity JOIN cs ON b.commodity IS NOT DISTINCT FROM cs.commodity
