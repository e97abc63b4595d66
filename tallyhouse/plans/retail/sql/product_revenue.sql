-- uses: plain_sales
SELECT product_name, sum(units_sold * retail_price) AS product_revenue FROM plain_sales GROUP BY product_name
