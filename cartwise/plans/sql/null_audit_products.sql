SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE upc IS NULL) AS upc_nulls,
       count(*) FILTER (WHERE product_description IS NULL) AS product_description_nulls,
       count(*) FILTER (WHERE commodity IS NULL) AS commodity_nulls,
       count(*) FILTER (WHERE brand IS NULL) AS brand_nulls,
       count(*) FILTER (WHERE product_size IS NULL) AS product_size_nulls
FROM product_catalog
