-- uses: sales_lines
SELECT time_stamp, nullif(product_name, '') AS product_name, units_sold, retail_price
FROM sales_lines WHERE bad_field IS NULL
