-- uses: sales_lines, till_sales
SELECT sale_date, product_name, coalesce(csv.lines, 0) AS csv_lines, coalesce(tsv.lines, 0) AS tsv_lines,
    coalesce(csv.units, 0)::BIGINT AS csv_units, coalesce(tsv.units, 0)::BIGINT AS tsv_units
FROM (
    SELECT time_stamp::DATE AS sale_date, product_name, count(*) AS lines, sum(units_sold) AS units
    FROM sales_lines WHERE bad_field IS NULL GROUP BY ALL
) AS csv
FULL JOIN (
    SELECT event_time::DATE AS sale_date, product_name, count(*) AS lines, sum(quantity) AS units
    FROM till_sales WHERE event_time IS NOT NULL GROUP BY ALL
) AS tsv USING (sale_date, product_name)
WHERE csv_lines <> tsv_lines OR csv_units <> tsv_units
