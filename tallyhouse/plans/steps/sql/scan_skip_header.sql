SELECT raw_line FROM winery_csv WHERE line_no <> 1
