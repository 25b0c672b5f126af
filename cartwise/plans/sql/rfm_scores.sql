WITH r AS (
  SELECT household, CAST(728 - max(day) AS INTEGER) AS recency_days, count(DISTINCT basket) AS total_transactions,
         CAST(sum(dollar_sales) AS DECIMAL(28,2)) AS total_spend
  FROM basket_lines
  WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL
  GROUP BY household),
s AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, household) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY total_transactions ASC NULLS FIRST, household) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY total_spend ASC NULLS FIRST, household) AS INTEGER) AS m_score
  FROM r)
SELECT household, recency_days, total_transactions, total_spend, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM s
