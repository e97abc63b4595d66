-- uses: package_edges
WITH RECURSIVE shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share FROM package_edges),
size AS (SELECT count(*) AS n FROM package_nodes),
scores(step, package, score) AS (
    SELECT 0, package, 1 / n FROM package_nodes, size
    UNION ALL
    SELECT step + 1, package, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(stranded, 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS received FROM scores JOIN shares ON source = package GROUP BY target
    ) ON target = package,
    size, (SELECT sum(score) AS stranded FROM scores WHERE package NOT IN (SELECT source FROM shares))
    WHERE step < 20
)
SELECT package, score FROM scores WHERE step = 20
