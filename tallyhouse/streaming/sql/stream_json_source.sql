-- uses: delivered_sales
SELECT product_name, units_sold FROM delivered_sales
