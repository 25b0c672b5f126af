WITH t AS (SELECT * FROM basket_lines WHERE dollar_sales > 0 OR dollar_sales IS NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.*, dp.commodity FROM t JOIN dp ON dp.upc = t.upc),
f AS (
  SELECT j.*, EXISTS (SELECT 1 FROM promo_calendar p WHERE p.upc = j.upc AND p.store = j.store AND p.week = j.week) AS promoted
  FROM j),
g AS (
  SELECT commodity,
         count(*) FILTER (WHERE promoted) AS promoted_lines, count(*) FILTER (WHERE NOT promoted) AS other_lines,
         CAST(coalesce(sum(units) FILTER (WHERE promoted), 0) AS BIGINT) AS promoted_units,
         CAST(coalesce(sum(units) FILTER (WHERE NOT promoted), 0) AS BIGINT) AS other_units,
         CAST(coalesce(sum(dollar_sales) FILTER (WHERE promoted), 0) AS DECIMAL(28,2)) AS promoted_sales,
         CAST(coalesce(sum(dollar_sales) FILTER (WHERE NOT promoted), 0) AS DECIMAL(28,2)) AS other_sales
  FROM f GROUP BY commodity)
SELECT *, CASE WHEN promoted_units + other_units <> 0
  THEN CAST((2 * CAST(promoted_units AS HUGEINT) * 10000 + (promoted_units + other_units)) // (2 * (promoted_units + other_units)) AS DOUBLE) / 100 END AS promoted_unit_share
FROM g
