WITH turning_days AS (
    SELECT product_id, start_date AS day FROM shop_offers
    UNION
    SELECT product_id, end_date + 1 FROM shop_offers WHERE end_date IS NOT NULL
), best AS (
    SELECT t.product_id, day, offer_name, discount
    FROM turning_days t
    LEFT JOIN shop_offers o ON o.product_id = t.product_id AND day BETWEEN start_date AND coalesce(end_date, day)
    QUALIFY row_number() OVER (PARTITION BY t.product_id, day ORDER BY discount DESC, offer_name) = 1
), changes AS (
    SELECT * FROM best
    WINDOW days AS (PARTITION BY product_id ORDER BY day)
    QUALIFY offer_name IS DISTINCT FROM lag(offer_name) OVER days OR discount IS DISTINCT FROM lag(discount) OVER days
)
SELECT
    product_id, day AS first_day, lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1 AS last_day,
    offer_name, discount
FROM changes
QUALIFY offer_name IS NOT NULL
