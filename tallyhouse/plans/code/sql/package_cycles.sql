-- uses: package_edges
WITH RECURSIVE reach(package, other) AS (
    SELECT source, target FROM package_edges
    UNION SELECT package, target FROM reach JOIN package_edges ON source = other
)
SELECT package, min(other) AS cycle_group, count(*) AS group_size
FROM (SELECT package, other FROM reach INTERSECT SELECT other, package FROM reach)
GROUP BY package
