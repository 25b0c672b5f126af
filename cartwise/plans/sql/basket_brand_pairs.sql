WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND basket IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
items AS (SELECT DISTINCT t.basket, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc WHERE dp.brand IS NOT NULL)
SELECT a.commodity AS category_1, a.brand AS brand_1, b.commodity AS category_2, b.brand AS brand_2,
       count(DISTINCT a.basket) AS num_baskets
FROM items a JOIN items b ON a.basket = b.basket AND a.brand < b.brand
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT a.basket) >= 2
