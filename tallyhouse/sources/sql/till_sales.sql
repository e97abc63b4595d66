-- uses: till_lines
SELECT * FROM till_lines WHERE product_name IS NOT NULL AND quantity IS NOT NULL
