SELECT strftime(run_date, '%Y%m%d_0200') AS run_stamp, id, nullif(winery, '') AS winery, nullif(variety, '') AS variety,
    nullif(province, '') AS province, nullif(country, '') AS country, points, price
FROM winery_snapshots
