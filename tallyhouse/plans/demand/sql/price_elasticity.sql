-- uses: named_sales
SELECT product_name, count(*) AS observations, regr_slope(ln(units_sold), ln(retail_price)) AS elasticity,
    regr_intercept(ln(units_sold), ln(retail_price)) AS intercept
FROM named_sales WHERE units_sold > 0 AND retail_price > 0
GROUP BY product_name HAVING count(*) >= 30 AND count(DISTINCT retail_price) >= 2
