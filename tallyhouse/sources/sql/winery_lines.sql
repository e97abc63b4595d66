SELECT *, CASE
    WHEN id IS NULL THEN 'id' WHEN winery IS NULL THEN 'winery' WHEN variety IS NULL THEN 'variety'
    WHEN province IS NULL THEN 'province' WHEN country IS NULL THEN 'country'
    WHEN points IS NULL THEN 'points' WHEN price IS NULL THEN 'price' END AS bad_field
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN try_cast(f[1] AS BIGINT) END
            AS id,
        f[2] AS winery, f[3] AS variety, f[4] AS province, f[5] AS country,
        CASE WHEN regexp_full_match(f[6], '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN try_cast(f[6] AS BIGINT) END
            AS points,
        if(f[7] = '', 0,
            CASE WHEN regexp_full_match(f[7],
                '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
                AND isfinite(try_cast(f[7] AS DOUBLE)) THEN try_cast(f[7] AS DOUBLE) END) AS price
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda cell: CASE WHEN starts_with(cell, '"')
                THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE cell END
        ) AS f
        FROM winery_csv WHERE line_no <> 1
    )
)
