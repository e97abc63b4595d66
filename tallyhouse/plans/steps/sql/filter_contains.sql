SELECT * FROM winery_csv WHERE contains(raw_line, 'California')
