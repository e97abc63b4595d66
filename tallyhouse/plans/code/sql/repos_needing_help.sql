-- uses: imports, file_facts
SELECT repo_name, files, help, coalesce(users, 0) AS dependents,
    CASE WHEN help >= 2 AND users >= 2 THEN ln(help) * ln(users) ELSE 0 END AS score
FROM (
    SELECT repo_name, count(*) AS files, sum(help)::BIGINT AS help
    FROM file_facts WHERE repo_name IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT owner.repo_name, count(DISTINCT imports.repo_name) AS users
    FROM file_facts AS owner JOIN imports ON imported_package = package AND imports.repo_name <> owner.repo_name
    GROUP BY ALL
) USING (repo_name)
