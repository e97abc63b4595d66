-- uses: deliveries
SELECT message_id, received_time, payload, if(sales IS NULL, 'not_json', 'bad_record') AS reason,
    len(list_filter(sales, lambda sale: sale IS NULL))::INTEGER AS bad_values
FROM deliveries WHERE sales IS NULL OR bad_values > 0
