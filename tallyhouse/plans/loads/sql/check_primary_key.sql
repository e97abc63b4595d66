SELECT run_date, id, count(*) AS row_count,
    count(DISTINCT (winery, variety, province, country, points, price)) AS versions
FROM winery_snapshots GROUP BY run_date, id HAVING row_count > 1
