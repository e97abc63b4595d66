-- uses: winery_lines
-- Spark writes very small and very large numbers as in 1.5E-4 and 1.0E7.
SELECT array_to_string(list_transform(
    [id::VARCHAR, winery, variety, province, country, points::VARCHAR,
        if(price = 0 OR abs(price) >= 1e-3 AND abs(price) < 1e7, price::VARCHAR,
            regexp_replace(printf('%.14E', price), '(\.\d+?)0*E\+?(-?)0*(\d+)', '\1E\2\3'))],
    lambda field: if(regexp_matches(field, '[",\r]'), '"' || replace(field, '"', '""') || '"', field)
), ',') AS line
FROM winery_lines WHERE bad_field IS NULL
