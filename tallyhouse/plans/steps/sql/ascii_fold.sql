-- uses: plain_revenue, folded_names
SELECT product_name, ascii_name FROM plain_revenue JOIN folded_names ON name = product_name
