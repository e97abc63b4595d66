SELECT file_name, raw_line FROM sales_csv WHERE line_no <> 1
