WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity, dp.brand FROM t JOIN dp ON dp.upc = t.upc),
db AS (SELECT DISTINCT household, commodity, day, brand FROM j WHERE day IS NOT NULL AND brand IS NOT NULL),
d AS (SELECT DISTINCT household, commodity, day FROM db),
steps AS (
  SELECT household, commodity, day, lag(day) OVER (PARTITION BY household, commodity ORDER BY day) AS prev_day FROM d)
SELECT s.commodity, a.brand AS from_brand, b.brand AS to_brand, count(*) AS transitions, count(DISTINCT s.household) AS households
FROM steps s
JOIN db a ON a.household = s.household AND a.commodity IS NOT DISTINCT FROM s.commodity AND a.day = s.prev_day
JOIN db b ON b.household = s.household AND b.commodity IS NOT DISTINCT FROM s.commodity AND b.day = s.day
WHERE s.prev_day IS NOT NULL
GROUP BY 1, 2, 3
