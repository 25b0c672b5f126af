WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc),
tot AS (SELECT count(DISTINCT household) AS total FROM t),
c AS (SELECT commodity, count(DISTINCT household) AS s FROM j GROUP BY commodity)
SELECT commodity, s AS category_shoppers, total,
       CAST((2 * CAST(s AS HUGEINT) * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS penetration_percent
FROM c, tot ORDER BY penetration_percent DESC, commodity NULLS LAST
