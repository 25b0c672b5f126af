SELECT count(*) AS num_rows FROM basket_lines WHERE dollar_sales <= 0
