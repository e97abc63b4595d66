-- uses: till_sales, offers
SELECT offer_name, count(DISTINCT product_id) AS products, count(*) FILTER (quantity IS NULL) AS unsold_products,
    count(quantity) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) FILTER (quantity >= 90) AS top_lines, count(*) FILTER (quantity < 5) AS poor_lines
FROM (SELECT DISTINCT product_id, offer_name FROM offers WHERE offer_name IS NOT NULL)
LEFT JOIN till_sales USING (product_id)
GROUP BY offer_name
