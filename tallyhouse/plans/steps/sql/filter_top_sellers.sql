-- uses: till_sales
SELECT file_name, line_no, product_id, product_name, quantity FROM till_sales WHERE quantity >= 90
