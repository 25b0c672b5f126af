WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
h AS (
  SELECT household, count(DISTINCT basket) AS totaltransactions,
         count(DISTINCT CASE WHEN coupon = 1 THEN basket END) AS coupon_transactions
  FROM t GROUP BY household)
SELECT household, totaltransactions, coupon_transactions,
       CAST(coupon_transactions * 100 // totaltransactions AS BIGINT) AS couponed_usage_per_transaction
FROM h WHERE totaltransactions > 0
ORDER BY couponed_usage_per_transaction DESC, totaltransactions DESC, household
