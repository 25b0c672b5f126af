WITH t AS (SELECT * FROM basket_lines WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL),
dp AS (SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL),
j AS (SELECT t.household, t.week, dp.commodity FROM t JOIN dp ON dp.upc = t.upc WHERE t.week IS NOT NULL),
w AS (SELECT DISTINCT household, commodity, week FROM j),
g AS (SELECT household, commodity, week - lag(week) OVER (PARTITION BY household, commodity ORDER BY week) AS gap FROM w),
s AS (
  SELECT household, commodity, count(*) AS weeks_bought, sum(gap) AS total_gap, count(gap) AS gaps
  FROM g GROUP BY household, commodity),
e AS (SELECT household, commodity, min(week) AS first_week, max(week) AS last_week FROM w GROUP BY household, commodity)
SELECT e.household, e.commodity, e.first_week, e.last_week, s.weeks_bought,
       CASE WHEN s.gaps > 0 THEN CAST((2 * CAST(s.total_gap AS HUGEINT) * 100 + s.gaps) // (2 * s.gaps) AS DOUBLE) / 100 END AS avg_weeks_between,
       (SELECT max(week) FROM j) - e.last_week AS weeks_since_last
FROM e JOIN s ON e.household = s.household AND e.commodity IS NOT DISTINCT FROM s.commodity
