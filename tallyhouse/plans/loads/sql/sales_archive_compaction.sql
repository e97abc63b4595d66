SELECT time_stamp, product_name, units_sold, retail_price, date_trunc('week', time_stamp)::DATE AS week_start,
    min(run_date) AS first_run_date, count(*) AS copies
FROM sales_archive GROUP BY ALL
