SELECT *, CASE
    WHEN time_stamp IS NULL THEN 'time_stamp' WHEN product_name IS NULL THEN 'product_name'
    WHEN units_sold IS NULL THEN 'units_sold' WHEN retail_price IS NULL THEN 'retail_price' END AS bad_field
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{1,6}') AND f[1] >= '0001'
            THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%f') END AS time_stamp,
        f[2] AS product_name,
        CASE WHEN regexp_full_match(f[3], '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN try_cast(f[3] AS BIGINT) END
            AS units_sold,
        CASE WHEN regexp_full_match(f[4], '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            AND isfinite(try_cast(f[4] AS DOUBLE)) THEN try_cast(f[4] AS DOUBLE) END AS retail_price
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda cell: CASE WHEN starts_with(cell, '"')
                THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE cell END
        ) AS f
        FROM sales_csv WHERE line_no <> 1
    )
)
