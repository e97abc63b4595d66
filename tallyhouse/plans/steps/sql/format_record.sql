-- uses: ascii_revenue
SELECT {'product_name': product_name, 'product_revenue': product_revenue} AS record FROM ascii_revenue
