-- uses: delivered_sales
SELECT product_name, count(*) AS records, sum(units_sold)::BIGINT AS units,
    min(publish_time) AS first_published, max(publish_time) AS last_published
FROM delivered_sales WHERE is_first GROUP BY product_name
