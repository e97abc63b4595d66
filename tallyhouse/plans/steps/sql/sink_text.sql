-- uses: till_sales
SELECT product_name FROM till_sales
