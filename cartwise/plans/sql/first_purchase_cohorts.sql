WITH hw AS (
  SELECT DISTINCT household, week FROM basket_lines
  WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL AND week IS NOT NULL),
c AS (SELECT household, min(week) AS cohort_week FROM hw GROUP BY household),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
a AS (
  SELECT c.cohort_week, hw.week - c.cohort_week AS weeks_since, count(DISTINCT hw.household) AS active_households
  FROM hw JOIN c USING (household) GROUP BY 1, 2)
SELECT a.cohort_week, a.weeks_since, s.cohort_size, a.active_households,
       CAST((2 * CAST(a.active_households AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 100 AS retention_percent
FROM a JOIN sizes s USING (cohort_week)
