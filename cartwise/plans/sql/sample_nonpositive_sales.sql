SELECT * FROM basket_lines
WHERE dollar_sales <= 0
ORDER BY upc NULLS LAST, dollar_sales NULLS LAST, units NULLS LAST, time_of_transaction NULLS LAST, geography NULLS LAST, week NULLS LAST, household NULLS LAST, store NULLS LAST, basket NULLS LAST, day NULLS LAST, coupon NULLS LAST, loaded_at NULLS LAST
LIMIT 10
