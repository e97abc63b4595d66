-- uses: named_sales
SELECT product_name, place, own::DOUBLE AS revenue, cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (cumulative - own) * 100 < total * 80 THEN 'A' WHEN (cumulative - own) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS place, sum(own) OVER best_first AS cumulative, sum(own) OVER () AS total
    FROM (SELECT product_name, sum(amount) AS own FROM named_sales GROUP BY product_name HAVING own > 0)
    WINDOW best_first AS (ORDER BY own DESC, product_name)
)
