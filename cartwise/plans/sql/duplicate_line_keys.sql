SELECT household, basket, upc, count(*) AS occurrences
FROM basket_lines
WHERE dollar_sales > 0 OR dollar_sales IS NULL
GROUP BY household, basket, upc
HAVING count(*) > 1
ORDER BY household NULLS LAST, basket NULLS LAST, upc NULLS LAST
LIMIT 10
