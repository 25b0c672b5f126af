WITH hw AS (
  SELECT DISTINCT household, week FROM basket_lines
  WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL AND week IS NOT NULL),
weeks AS (SELECT unnest(range(min(week), max(week) + 1)) AS week FROM hw)
SELECT w.week,
       (SELECT count(*) FROM hw WHERE hw.week = w.week) AS weekly_households,
       (SELECT count(DISTINCT household) FROM hw WHERE hw.week BETWEEN w.week - 3 AND w.week) AS active_households
FROM weeks w
