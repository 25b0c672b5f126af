SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS normalized_brand,
       count(DISTINCT brand) AS num_variants,
       list_sort(list(DISTINCT brand)) AS variants,
       count(DISTINCT upc) AS num_products
FROM product_catalog
WHERE brand IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT brand) > 1
