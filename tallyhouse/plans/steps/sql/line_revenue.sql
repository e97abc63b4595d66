-- uses: plain_sales
SELECT file_name, line_no, product_name, units_sold * retail_price AS revenue FROM plain_sales WHERE width = 4
