-- uses: delivered_sales
SELECT message_id, record_no, publish_time, product_name, units_sold FROM delivered_sales WHERE is_first
