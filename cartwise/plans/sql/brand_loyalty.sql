WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc),
hc AS (SELECT household, commodity, count(DISTINCT brand) AS k FROM j GROUP BY household, commodity),
c AS (SELECT commodity, count(*) AS n, count(*) FILTER (WHERE k = 1) AS l, count(*) FILTER (WHERE k > 1) AS s FROM hc GROUP BY commodity)
SELECT commodity AS category, n AS total_households, l AS brand_loyals,
       CAST((2 * CAST(l AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS brand_loyalty_rate,
       s AS switchers,
       CAST((2 * CAST(s AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS switch_rate
FROM c ORDER BY category NULLS LAST
