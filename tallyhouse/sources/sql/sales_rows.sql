-- uses: sales_lines
SELECT *, units_sold IS NOT NULL AND retail_price IS NOT NULL AS fits
FROM (
    SELECT time_stamp::DATE AS time_stamp, nullif(product_name, '') AS product_name,
        try_cast(units_sold AS INTEGER) AS units_sold, try_cast(retail_price::VARCHAR AS DECIMAL(18, 4)) AS retail_price
    FROM sales_lines WHERE bad_field IS NULL
)
