-- uses: package_edges
WITH RECURSIVE needy AS (
    SELECT package FROM package_nodes JOIN package_edges ON target = package WHERE help > 0
    GROUP BY package, help ORDER BY help * count(*) DESC, package LIMIT 5
),
reach(needy_package, dependent_package, distance) USING KEY (needy_package, dependent_package) AS (
    SELECT package, package, 0 FROM needy
    UNION ALL
    SELECT DISTINCT needy_package, source, distance + 1
    FROM reach AS frontier JOIN package_edges ON target = dependent_package
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reach AS known
        WHERE known.needy_package = frontier.needy_package AND known.dependent_package = source
    )
)
SELECT * FROM reach WHERE distance > 0
