-- uses: delivered_sales
SELECT product_name, min(publish_time) AS burst_start, max(publish_time) AS burst_end, count(*) AS records,
    sum(units_sold)::BIGINT AS units
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_name ORDER BY publish_time) AS burst
    FROM (
        SELECT *, publish_time > lag(publish_time) OVER (PARTITION BY product_name ORDER BY publish_time)
            + INTERVAL 30 MINUTE AS opens
        FROM delivered_sales WHERE is_first
    )
)
GROUP BY product_name, burst
