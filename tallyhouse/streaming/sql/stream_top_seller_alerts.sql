-- uses: delivered_sales
SELECT product_name, sale_date, min(received_time) AS alert_time,
    arg_min(so_far, received_time)::BIGINT AS units_at_alert
FROM (
    SELECT *, publish_time::DATE AS sale_date,
        sum(units_sold) OVER (PARTITION BY product_name, publish_time::DATE ORDER BY received_time) AS so_far
    FROM delivered_sales WHERE is_first
)
WHERE so_far >= 90 GROUP BY product_name, sale_date
