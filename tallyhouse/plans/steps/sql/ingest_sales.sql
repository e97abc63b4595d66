-- uses: sales_lines
SELECT time_stamp, product_name, units_sold, retail_price FROM sales_lines WHERE bad_field IS NULL
