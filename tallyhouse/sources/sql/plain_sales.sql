SELECT * FROM (
    SELECT file_name, line_no, len(f) AS width, f[2] AS product_name,
        CASE WHEN regexp_full_match(f[3], '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            AND isfinite(try_cast(f[3] AS DOUBLE)) THEN try_cast(f[3] AS DOUBLE) END AS units_sold,
        CASE WHEN regexp_full_match(f[4], '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            AND isfinite(try_cast(f[4] AS DOUBLE)) THEN try_cast(f[4] AS DOUBLE) END AS retail_price
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM sales_plain)
)
WHERE units_sold IS NOT NULL AND retail_price IS NOT NULL
