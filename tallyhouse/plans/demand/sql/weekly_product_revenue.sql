-- uses: named_sales
WITH weekly AS (SELECT week_start, product_name, sum(units_sold)::BIGINT AS units, sum(amount) AS revenue
    FROM named_sales GROUP BY ALL)
SELECT this.week_start, this.product_name, this.units, this.revenue::DOUBLE AS revenue,
    earlier.revenue::DOUBLE AS previous_revenue,
    CASE WHEN earlier.revenue > 0 THEN (this.revenue - earlier.revenue)::DOUBLE / earlier.revenue::DOUBLE END AS growth
FROM weekly AS this
LEFT JOIN weekly AS earlier ON earlier.product_name = this.product_name AND earlier.week_start = this.week_start - 7
