WITH l AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE upc IS NULL) AS upc_nulls, count(*) FILTER (WHERE dollar_sales IS NULL) AS dollar_sales_nulls,
    count(*) FILTER (WHERE units IS NULL) AS units_nulls, count(*) FILTER (WHERE time_of_transaction IS NULL) AS time_of_transaction_nulls,
    count(*) FILTER (WHERE geography IS NULL) AS geography_nulls, count(*) FILTER (WHERE week IS NULL) AS week_nulls,
    count(*) FILTER (WHERE household IS NULL) AS household_nulls, count(*) FILTER (WHERE store IS NULL) AS store_nulls,
    count(*) FILTER (WHERE basket IS NULL) AS basket_nulls, count(*) FILTER (WHERE day IS NULL) AS day_nulls,
    count(*) FILTER (WHERE coupon IS NULL) AS coupon_nulls, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at_nulls,
    count(*) FILTER (WHERE dollar_sales <= 0) AS nonpositive_sales, count(*) FILTER (WHERE units <= 0) AS nonpositive_units,
    count(*) FILTER (WHERE coupon IS NOT NULL AND coupon NOT IN (0, 1)) AS bad_coupon_flag,
    (SELECT count(*) FROM (SELECT household, basket, upc FROM basket_lines GROUP BY ALL HAVING count(*) > 1)) AS repeated_line_keys,
    (SELECT count(DISTINCT upc) FROM basket_lines b WHERE upc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.upc = b.upc)) AS orphan_upcs
  FROM basket_lines),
p AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE upc IS NULL) AS upc_nulls,
    count(*) FILTER (WHERE product_description IS NULL) AS product_description_nulls,
    count(*) FILTER (WHERE commodity IS NULL) AS commodity_nulls, count(*) FILTER (WHERE brand IS NULL) AS brand_nulls,
    count(*) FILTER (WHERE product_size IS NULL) AS product_size_nulls
  FROM product_catalog),
q AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE upc IS NULL) AS upc_nulls, count(*) FILTER (WHERE store IS NULL) AS store_nulls,
    count(*) FILTER (WHERE week IS NULL) AS week_nulls, count(*) FILTER (WHERE feature_desc IS NULL) AS feature_desc_nulls,
    count(*) FILTER (WHERE display_desc IS NULL) AS display_desc_nulls, count(*) FILTER (WHERE geography IS NULL) AS geography_nulls,
    (SELECT count(*) FROM (SELECT upc, store, week FROM (SELECT DISTINCT * FROM promo_calendar) GROUP BY ALL HAVING count(*) > 1)) AS conflicting_promotions
  FROM promo_calendar)
SELECT 'basket_lines' AS table_name, u."check", CAST(u.failing_rows AS BIGINT) AS failing_rows FROM (UNPIVOT l ON COLUMNS(*) INTO NAME "check" VALUE failing_rows) u
UNION ALL
SELECT 'product_catalog', u."check", CAST(u.failing_rows AS BIGINT) FROM (UNPIVOT p ON COLUMNS(*) INTO NAME "check" VALUE failing_rows) u
UNION ALL
SELECT 'promo_calendar', u."check", CAST(u.failing_rows AS BIGINT) FROM (UNPIVOT q ON COLUMNS(*) INTO NAME "check" VALUE failing_rows) u
