-- uses: delivered_sales
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records, sum(units_sold)::BIGINT AS units
FROM (
    SELECT units_sold, time_bucket(INTERVAL 30 MINUTE, publish_time) - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE])
        AS window_start
    FROM delivered_sales WHERE received_time <= publish_time + INTERVAL 1 HOUR
)
GROUP BY window_start
