-- uses: package_edges
WITH RECURSIVE links AS (SELECT source, target FROM package_edges UNION SELECT target, source FROM package_edges),
reach(origin, package) AS (
    SELECT package, package FROM package_nodes
    UNION SELECT origin, target FROM reach JOIN links ON source = package WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT package, min(origin) AS component FROM reach GROUP BY package)
