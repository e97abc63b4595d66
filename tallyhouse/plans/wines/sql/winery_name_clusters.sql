-- uses: folded_names
WITH RECURSIVE spellings AS MATERIALIZED (
    SELECT row_number() OVER () AS n, *
    FROM (
        SELECT province, winery, lower(regexp_replace(ascii_name, '[^A-Za-z0-9]', '', 'g')) AS plain, count(*) AS wines
        FROM winery_stored JOIN folded_names ON name = winery GROUP BY ALL
    )
),
links AS (
    SELECT a.n AS a, b.n AS b FROM spellings AS a JOIN spellings AS b ON a.province IS NOT DISTINCT FROM b.province
    WHERE a.plain <> '' AND b.plain <> '' AND levenshtein(a.plain, b.plain) <= 1
),
reach(n, other) AS (SELECT n, n FROM spellings UNION SELECT n, b FROM reach JOIN links ON other = a)
SELECT own.province, own.winery, own.wines,
    first(member.winery ORDER BY member.wines DESC, member.winery) AS canonical_winery,
    count(*) AS cluster_size
FROM reach JOIN spellings AS own USING (n) JOIN spellings AS member ON member.n = other
GROUP BY own.province, own.winery, own.wines
