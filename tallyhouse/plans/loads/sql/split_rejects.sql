-- uses: winery_lines, sales_lines
SELECT 'winery' AS feed, file_name, line_no, raw_line, bad_field FROM winery_lines WHERE bad_field IS NOT NULL
UNION ALL
SELECT 'sales', file_name, line_no, raw_line, bad_field FROM sales_lines WHERE bad_field IS NOT NULL
