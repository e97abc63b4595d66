-- uses: wine_rows
WITH incoming AS (
    SELECT id, winery, variety, province, country, points, price FROM wine_rows WHERE fits
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM winery_stored), 'updated', 'inserted') AS action
FROM (FROM incoming EXCEPT FROM winery_stored)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM winery_stored)
UNION ALL
SELECT *, 'kept' FROM winery_stored ANTI JOIN incoming USING (id)
