-- uses: till_sales, offers
SELECT product_name FROM till_sales WHERE quantity >= 90 AND product_id IN (SELECT product_id FROM offers)
