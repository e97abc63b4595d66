-- uses: sales_lines
SELECT file_name, line_no, f[1] AS time_text, time_stamp FROM sales_lines
