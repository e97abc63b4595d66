-- uses: delivered_sales
SELECT sale_date, (row_number() OVER (PARTITION BY sale_date ORDER BY units DESC, product_name))::INTEGER AS place,
    product_name, units
FROM (
    SELECT publish_time::DATE AS sale_date, product_name, sum(units_sold)::BIGINT AS units
    FROM delivered_sales WHERE is_first GROUP BY ALL
)
QUALIFY place <= 10
