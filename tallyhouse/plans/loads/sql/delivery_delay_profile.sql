WITH delays AS (SELECT epoch_us(received_time) - epoch_us(publish_time) AS delay FROM sales_messages)
SELECT limit_seconds, count(*) AS deliveries,
    (SELECT avg((delay > limit_seconds * 1000000)::INTEGER) FROM delays) AS late_share
FROM delays ASOF JOIN (SELECT 1::BIGINT << range AS limit_seconds FROM range(40)) ON delay <= limit_seconds * 1000000
GROUP BY limit_seconds
