-- uses: winery_lines
SELECT file_name, line_no, f[6] AS points_text, f[7] AS price_text, points, price FROM winery_lines
