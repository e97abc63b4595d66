-- uses: named_sales
SELECT coalesce(
    list({'product_name': product_name, 'product_revenue': revenue::DOUBLE} ORDER BY revenue DESC, product_name)[:10],
    []
) AS top_products
FROM (SELECT product_name, sum(amount) AS revenue FROM named_sales GROUP BY product_name)
