WITH h AS (
  SELECT household, count(DISTINCT basket) AS b FROM basket_lines
  WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL GROUP BY household),
hist AS (SELECT b, count(*) AS n FROM h GROUP BY b)
SELECT CAST(b AS BIGINT) AS transaction_per_house, n AS num_households,
       CAST((2 * CAST(n AS HUGEINT) * 10000000 + (SELECT count(*) FROM h)) // (2 * (SELECT count(*) FROM h)) AS DOUBLE) / 100000 AS percentage_of_households
FROM hist ORDER BY b
