SELECT DISTINCT coupon FROM basket_lines
WHERE dollar_sales > 0 OR dollar_sales IS NULL
