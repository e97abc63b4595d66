SELECT *, time_stamp::DATE AS sale_date, date_trunc('week', time_stamp)::DATE AS week_start,
    units_sold * retail_price::DECIMAL(38, 4) AS amount
FROM sales_archive WHERE product_name IS NOT NULL
