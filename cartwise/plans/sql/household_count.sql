SELECT count(DISTINCT household) AS num_households
FROM basket_lines WHERE dollar_sales > 0 OR dollar_sales IS NULL
