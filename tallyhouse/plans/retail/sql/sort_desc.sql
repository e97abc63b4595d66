-- uses: ascii_revenue
SELECT row_number() OVER (ORDER BY product_revenue DESC, product_name) AS place, * FROM ascii_revenue
