-- uses: winery_lines
SELECT id, winery, variety, province, country, points, price FROM winery_lines WHERE bad_field IS NULL
