-- uses: winery_lines, sales_lines
SELECT feed, file_name,
    bool_or(line_no = 1 AND regexp_replace(raw_line, '^\x{FEFF}', '') = header) AS header_ok,
    count(*) FILTER (line_no <> 1) AS data_lines,
    data_lines - count(bad_field) AS clean_lines,
    count(bad_field) AS rejected_lines,
    count(*) FILTER (line_no <> 1 AND raw_line = '') AS blank_lines,
    rejected_lines / nullif(data_lines, 0) AS reject_rate
FROM (
    SELECT 'winery' AS feed, 'id,winery,variety,province,country,points,price' AS header, file_name, line_no, raw_line,
        bad_field
    FROM winery_csv LEFT JOIN winery_lines USING (file_name, line_no, raw_line)
    UNION ALL
    SELECT 'sales', 'time_stamp,product_name,units_sold,retail_price', file_name, line_no, raw_line, bad_field
    FROM sales_csv LEFT JOIN sales_lines USING (file_name, line_no, raw_line)
)
GROUP BY feed, file_name
