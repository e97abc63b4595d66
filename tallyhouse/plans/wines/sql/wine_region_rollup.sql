SELECT CASE grouping(country, province) WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
    country, province, count(*) AS wines, count(DISTINCT winery) AS wineries, avg(points) AS mean_points,
    count(*) FILTER (price > 0) AS priced_wines, median(price::DOUBLE) FILTER (price > 0) AS median_price
FROM winery_stored GROUP BY ROLLUP (country, province)
