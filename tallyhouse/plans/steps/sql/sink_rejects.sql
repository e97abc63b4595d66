-- uses: sales_lines
SELECT raw_line FROM sales_lines WHERE bad_field IS NOT NULL
