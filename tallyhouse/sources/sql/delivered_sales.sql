-- uses: deliveries
SELECT message_id, record_no::INTEGER AS record_no, publish_time, received_time, is_first,
    sale.product_name AS product_name, sale.units_sold AS units_sold
FROM (
    SELECT *, unnest(sales) AS sale, generate_subscripts(sales, 1) AS record_no
    FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_time) = 1 AS is_first FROM deliveries)
)
WHERE sale IS NOT NULL
