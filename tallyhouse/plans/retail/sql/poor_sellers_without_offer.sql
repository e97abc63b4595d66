-- uses: till_sales, offers
SELECT product_id, first(product_name ORDER BY name_lines DESC, product_name) AS product_name,
    count(*) FILTER (quantity < 5) AS poor_lines, count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM (SELECT *, count(*) OVER (PARTITION BY product_id, product_name) AS name_lines FROM till_sales)
WHERE product_id NOT IN (SELECT product_id FROM offers)
GROUP BY product_id HAVING min(quantity) < 5 AND max(quantity) < 90
