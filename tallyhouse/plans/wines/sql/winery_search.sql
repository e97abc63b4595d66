SELECT raw_line FROM winery_csv WHERE contains(raw_line, 'California')
