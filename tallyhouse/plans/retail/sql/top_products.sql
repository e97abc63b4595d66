-- uses: plain_revenue
SELECT (row_number() OVER (ORDER BY product_revenue DESC, product_name))::INTEGER AS place, * FROM plain_revenue
QUALIFY place <= 10
