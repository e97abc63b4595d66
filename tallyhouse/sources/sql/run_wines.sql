SELECT *, (winery, variety, province, country, points, price) AS wine FROM winery_snapshots
QUALIFY row_number() OVER (
    PARTITION BY run_date, id
    ORDER BY price DESC, points DESC, winery DESC NULLS LAST, variety DESC NULLS LAST,
        province DESC NULLS LAST, country DESC NULLS LAST
) = 1
