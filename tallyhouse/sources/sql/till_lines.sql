SELECT file_name, line_no, raw_line, f[1] AS product_id, f[3] AS product_name,
    CASE WHEN regexp_full_match(f[-1], '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN try_cast(f[-1] AS BIGINT) END
        AS quantity,
    CASE WHEN stamp >= '0001' THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM (
    SELECT *, string_split(raw_line, chr(9)) AS f,
        regexp_extract(raw_line, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1) AS stamp
    FROM sales_tsv
)
