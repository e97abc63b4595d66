-- uses: sales_lines
SELECT * FROM (
    SELECT file_name, line_no, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS time_stamp,
        nullif(product_name, '') AS product_name, units_sold, retail_price
    FROM sales_lines
    WHERE regexp_full_match(f[1], '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND f[1] >= '0001'
)
WHERE time_stamp IS NOT NULL AND units_sold IS NOT NULL AND retail_price IS NOT NULL
