WITH t AS (SELECT * FROM basket_lines WHERE dollar_sales > 0 OR dollar_sales IS NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc)
SELECT week, commodity, CAST(sum(dollar_sales) AS DECIMAL(28,2)) AS sales, CAST(sum(units) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT basket) AS baskets, count(DISTINCT household) AS households
FROM j GROUP BY week, commodity
