-- DuckDB has no NFKD, so the common compatibility characters are spelled out.
SELECT name, regexp_replace(strip_accents(list_reduce(
    ['ﬁ=fi', 'ﬂ=fl', 'ﬀ=ff', 'ﬃ=ffi', '™=TM', '№=No', '…=...', '²=2', '³=3', '½=12', 'Ｌ=L', chr(160) || '= '],
    lambda folded, rule: replace(folded, rule[1], rule[3:]), name)), '[^[:ascii:]]', '', 'g') AS ascii_name
FROM (
    SELECT split_part(raw_line, ',', 2) AS name FROM sales_plain
    UNION SELECT product_name FROM sales_archive
    UNION SELECT winery FROM winery_stored
)
