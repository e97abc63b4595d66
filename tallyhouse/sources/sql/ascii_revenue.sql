-- uses: plain_revenue, folded_names
SELECT ascii_name AS product_name, product_revenue FROM plain_revenue JOIN folded_names ON name = product_name
