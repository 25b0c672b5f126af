WITH t AS (SELECT * FROM basket_lines WHERE dollar_sales > 0 OR dollar_sales IS NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity FROM t JOIN dp ON dp.upc = t.upc),
pd AS (SELECT DISTINCT upc, store, week, display_desc FROM promo_calendar WHERE upc IS NOT NULL AND store IS NOT NULL AND week IS NOT NULL),
m AS (
  SELECT j.commodity, j.units, pd.display_desc, pd.upc IS NOT NULL AS matched
  FROM j LEFT JOIN pd ON pd.upc = j.upc AND pd.store = j.store AND pd.week = j.week),
g AS (
  SELECT commodity, CASE WHEN matched THEN display_desc ELSE 'none' END AS display,
         count(*) AS lines, CAST(sum(units) AS BIGINT) AS units, count(units) AS cu
  FROM m GROUP BY 1, 2)
SELECT commodity, display, lines, units,
       CASE WHEN cu > 0 THEN sign(units) * CAST((2 * CAST(abs(units) AS HUGEINT) * 10000 + cu) // (2 * cu) AS DOUBLE) / 10000 END AS units_per_line
FROM g
