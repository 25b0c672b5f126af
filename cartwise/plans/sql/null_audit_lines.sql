SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE upc IS NULL) AS upc_nulls,
       count(*) FILTER (WHERE household IS NULL) AS household_nulls,
       count(*) FILTER (WHERE dollar_sales IS NULL) AS dollar_nulls,
       count(*) FILTER (WHERE units IS NULL) AS units_nulls
FROM basket_lines
