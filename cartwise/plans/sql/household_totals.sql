SELECT household, sum(dollar_sales) AS total_spend, count(DISTINCT basket) AS total_transactions,
       CAST(sum(units) AS BIGINT) AS total_units_purchased
FROM basket_lines
WHERE (dollar_sales > 0 OR dollar_sales IS NULL) AND household IS NOT NULL
GROUP BY household
ORDER BY total_spend DESC NULLS LAST, total_transactions DESC, total_units_purchased DESC NULLS LAST, household
