SELECT time_stamp::DATE AS sale_date, product_name, count(*) AS line_count, sum(units_sold)::BIGINT AS units,
    sum(units_sold * retail_price::DECIMAL(38, 4))::DOUBLE AS revenue, max(run_date) AS last_run_date
FROM sales_archive GROUP BY ALL
