-- uses: till_sales, offers
WITH ids AS (
    SELECT *, regexp_replace(regexp_replace(product_id, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '^0+(\d)', '\1')
        AS bare_id
    FROM (SELECT product_id, quantity FROM till_sales UNION ALL SELECT product_id, NULL FROM offers)
)
SELECT product_id, offered_as, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    count(*) FILTER (quantity >= 90) AS top_lines
FROM ids
JOIN (SELECT bare_id, min(product_id) AS offered_as FROM ids WHERE quantity IS NULL GROUP BY bare_id) USING (bare_id)
WHERE product_id NOT IN (SELECT product_id FROM offers)
GROUP BY product_id, offered_as
