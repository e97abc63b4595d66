SELECT raw_line FROM winery_csv
