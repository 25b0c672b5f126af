SELECT DISTINCT t.upc
FROM basket_lines t
WHERE (t.dollar_sales > 0 OR t.dollar_sales IS NULL)
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.upc = t.upc)
