-- uses: named_sales, folded_names
SELECT product_name, ascii_name, count(*) OVER (PARTITION BY ascii_name) AS spellings,
    revenue::DOUBLE AS product_revenue,
    (sum(revenue) OVER (PARTITION BY ascii_name))::DOUBLE AS merged_revenue
FROM (SELECT product_name, sum(amount) AS revenue FROM named_sales GROUP BY product_name)
JOIN folded_names ON name = product_name
QUALIFY spellings > 1
