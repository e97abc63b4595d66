-- uses: named_sales
WITH ranked AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY sum(amount) DESC, product_name))::INTEGER
        AS place,
        product_name, sum(amount)::DOUBLE AS revenue
    FROM named_sales GROUP BY week_start, product_name
)
SELECT this.*, earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.product_name = this.product_name AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10
