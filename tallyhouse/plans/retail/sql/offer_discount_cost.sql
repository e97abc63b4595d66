-- uses: till_sales, offers, sales_lines
SELECT product_id, discount, count(*) AS line_count, count(*) - count(price) AS unpriced_lines,
    coalesce(sum(quantity * price), 0) AS gross_revenue, gross_revenue * discount / 100 AS discount_cost
FROM (SELECT * FROM till_sales WHERE event_time IS NOT NULL) AS sale
JOIN (SELECT product_id, max(discount)::INTEGER AS discount FROM offers WHERE discount BETWEEN 0 AND 100 GROUP BY ALL)
    USING (product_id)
ASOF LEFT JOIN (
    SELECT product_name, date_trunc('second', time_stamp) AS since, max(retail_price) AS price
    FROM sales_lines WHERE bad_field IS NULL GROUP BY ALL
) AS prices ON sale.product_name = prices.product_name AND sale.event_time >= prices.since
GROUP BY product_id, discount
