WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL AND store IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc),
s AS (SELECT store, count(DISTINCT household) AS sh FROM t GROUP BY store),
c AS (SELECT store, commodity, count(DISTINCT household) AS cs FROM j GROUP BY store, commodity)
SELECT c.store, c.commodity, c.cs AS category_shoppers, s.sh AS store_households,
       CAST((2 * CAST(c.cs AS HUGEINT) * 10000 + s.sh) // (2 * s.sh) AS DOUBLE) / 100 AS penetration_percent
FROM c JOIN s USING (store)
