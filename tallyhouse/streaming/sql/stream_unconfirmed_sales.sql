-- uses: till_sales, delivered_sales
SELECT product_id, product_name, quantity, event_time FROM till_sales AS sale
WHERE event_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM delivered_sales AS message
    WHERE message.product_name = sale.product_name AND units_sold = quantity
        AND publish_time BETWEEN event_time AND event_time + INTERVAL 5 MINUTE
)
