-- uses: winery_lines
SELECT *, points IS NOT NULL AND price IS NOT NULL AS fits
FROM (
    SELECT file_name, line_no, id, nullif(winery, '') AS winery, nullif(variety, '') AS variety,
        nullif(province, '') AS province, nullif(country, '') AS country,
        try_cast(points AS INTEGER) AS points, try_cast(price::VARCHAR AS DECIMAL(18, 4)) AS price
    FROM winery_lines WHERE bad_field IS NULL
)
