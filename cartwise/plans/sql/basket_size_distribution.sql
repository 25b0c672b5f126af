WITH b AS (
  SELECT basket, count(*) AS n, sum(dollar_sales) AS s FROM basket_lines
  WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND basket IS NOT NULL GROUP BY basket),
h AS (SELECT n, count(*) AS num_baskets, sum(s) AS total, count(s) AS c FROM b GROUP BY n),
tot AS (SELECT count(*) AS nb FROM b)
SELECT CAST(n AS BIGINT) AS lines_in_basket, num_baskets,
       CAST((2 * CAST(num_baskets AS HUGEINT) * 10000000 + nb) // (2 * nb) AS DOUBLE) / 100000 AS percentage_of_baskets,
       CASE WHEN c > 0 THEN CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + c) // (2 * c) AS DECIMAL(38,0)) / 100 AS DECIMAL(28,2)) END AS avg_basket_spend
FROM h, tot ORDER BY n
