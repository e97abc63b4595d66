-- uses: plain_sales
SELECT product_name, if(count(exact) = count(*), sum(exact)::DOUBLE, sum(units_sold * retail_price)) AS product_revenue
FROM (
    SELECT *, CASE WHEN units::DOUBLE = units_sold AND price::DOUBLE = retail_price THEN units * price END AS exact
    FROM (
        SELECT *, try_cast(units_sold AS DECIMAL(19, 8)) AS units, try_cast(retail_price AS DECIMAL(19, 8)) AS price
        FROM plain_sales WHERE width = 4
    )
)
GROUP BY product_name
