-- uses: sales_rows
SELECT * EXCLUDE (fits) FROM sales_rows WHERE fits
