SELECT DISTINCT * FROM product_catalog WHERE upc IS NOT NULL
