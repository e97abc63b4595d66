-- uses: imports
WITH RECURSIVE pairs AS (
    SELECT DISTINCT file_id, imported_package AS item FROM imports WHERE imported_package IS NOT NULL
),
size AS (SELECT count(DISTINCT file_id) AS n FROM pairs),
items AS (SELECT pairs.*, count(*) OVER (PARTITION BY item) / n AS share FROM pairs, size QUALIFY share > 0.009),
sets(file_id, packages, last_item, set_size, expected) AS (
    SELECT file_id, item, item, 1, share FROM items
    UNION ALL
    SELECT file_id, packages || ' ' || item, item, set_size + 1, expected * share
    FROM sets JOIN items USING (file_id) WHERE item > last_item AND set_size < 4
)
SELECT packages, set_size, count(*) AS files, count(*) / n / min(expected) AS lift
FROM sets, size WHERE set_size > 1
GROUP BY packages, set_size, n HAVING count(*) >= 5 AND 100 * count(*) >= n
