-- uses: named_sales
WITH daily AS (SELECT product_name, sale_date, count(*) AS line_count FROM named_sales GROUP BY ALL)
SELECT product_name, sale_date, line_count, total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM (
    SELECT this.product_name, this.sale_date, this.line_count, coalesce(sum(earlier.line_count), 0) AS total,
        coalesce(sum(earlier.line_count * earlier.line_count), 0) AS squares
    FROM (FROM daily QUALIFY sale_date >= min(sale_date) OVER (PARTITION BY product_name) + 28 AND line_count >= 5)
        AS this
    LEFT JOIN daily AS earlier ON earlier.product_name = this.product_name
        AND this.sale_date - earlier.sale_date BETWEEN 1 AND 28
    GROUP BY ALL
)
WHERE 28 * line_count > total
    AND (28 * line_count - total) * (28 * line_count - total) > 9 * (28 * squares - total * total)
