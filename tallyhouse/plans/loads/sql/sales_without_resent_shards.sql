-- uses: sales_lines
SELECT time_stamp, product_name, units_sold, retail_price FROM sales_lines
WHERE bad_field IS NULL AND file_name IN (
    SELECT first(file_name ORDER BY arrived_on, file_name)
    FROM (
        SELECT file_name, min(arrived_on) AS arrived_on, list(raw_line ORDER BY raw_line) FILTER (line_no <> 1) AS lines
        FROM sales_csv GROUP BY file_name
    )
    GROUP BY lines
)
