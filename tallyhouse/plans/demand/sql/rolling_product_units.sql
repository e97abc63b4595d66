-- uses: named_sales
SELECT *, (sum(units) OVER (PARTITION BY product_name ORDER BY sale_date ROWS 6 PRECEDING))::BIGINT AS units_7d,
    (sum(units) OVER (PARTITION BY product_name ORDER BY sale_date ROWS 27 PRECEDING))::BIGINT AS units_28d
FROM (
    SELECT product_name, sale_date, coalesce(sum(units_sold), 0)::BIGINT AS units
    FROM (
        SELECT product_name, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
        FROM named_sales GROUP BY product_name
    )
    LEFT JOIN named_sales USING (product_name, sale_date)
    GROUP BY product_name, sale_date
)
