SELECT upc, dollar_sales, units, time_of_transaction, geography, week, household, store, basket, day, coupon, min(loaded_at) AS loaded_at
FROM basket_lines
GROUP BY upc, dollar_sales, units, time_of_transaction, geography, week, household, store, basket, day, coupon
