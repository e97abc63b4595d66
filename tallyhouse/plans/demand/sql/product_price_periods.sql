-- uses: named_sales
SELECT product_name, min(sale_date) AS valid_from,
    lead(min(sale_date)) OVER (PARTITION BY product_name ORDER BY min(sale_date)) AS valid_to,
    price AS retail_price, count(*) AS selling_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY sale_date)
        - row_number() OVER (PARTITION BY product_name, price ORDER BY sale_date) AS island
    FROM (
        SELECT product_name, sale_date, last(retail_price ORDER BY time_stamp, retail_price) AS price
        FROM named_sales WHERE retail_price > 0 GROUP BY ALL
    )
)
GROUP BY product_name, price, island
