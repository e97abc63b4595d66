-- uses: till_sales, offers
SELECT product_id, file_name, line_no, product_name, quantity FROM till_sales SEMI JOIN offers USING (product_id)
    WHERE quantity >= 90
