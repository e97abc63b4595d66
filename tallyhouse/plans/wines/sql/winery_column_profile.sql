WITH cells AS (
    SELECT run_date,
        unnest(['id', 'winery', 'variety', 'province', 'country', 'points', 'price']) AS column_name,
        nullif(unnest([id::VARCHAR, winery, variety, province, country, points::VARCHAR, nullif(price, 0)::VARCHAR]),
            '') AS cell,
        unnest([id, NULL, NULL, NULL, NULL, points, price]::DECIMAL(38, 4)[]) AS number
    FROM winery_snapshots
)
SELECT run_date, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count, first(cell ORDER BY frequency DESC, number, cell) AS top_value,
    max(frequency) AS top_count
FROM (SELECT *, count(cell) OVER (PARTITION BY run_date, column_name, cell) AS frequency FROM cells)
GROUP BY run_date, column_name
