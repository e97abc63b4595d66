-- uses: till_sales
SELECT file_name, line_no, product_id, product_name, quantity, if(quantity >= 90, 'top', 'poor') AS tier
FROM till_sales WHERE quantity >= 90 OR quantity < 5
