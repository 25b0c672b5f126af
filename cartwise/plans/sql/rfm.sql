SELECT household, CAST(728 - max(day) AS INTEGER) AS recency_days, count(DISTINCT basket) AS total_transactions,
       CAST(sum(dollar_sales) AS DECIMAL(28,2)) AS total_spend
FROM basket_lines
WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL
GROUP BY household
