-- uses: till_sales
SELECT if(quantity >= 90, 'top', 'poor') AS tier, product_name FROM till_sales WHERE quantity >= 90 OR quantity < 5
