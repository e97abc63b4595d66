SELECT f[1] AS product_id, f[2] AS offer_name,
    CASE WHEN regexp_full_match(f[3], '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN try_cast(f[3] AS BIGINT) END
        AS discount
FROM (SELECT string_split(raw_line, chr(9)) AS f FROM offers_tsv)
