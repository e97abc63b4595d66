-- uses: prefixes
SELECT package, count(*) AS using_repos, count(*) - count(owns) AS outside_repos
FROM (SELECT DISTINCT package, repo_name FROM prefixes WHERE is_import AND repo_name IS NOT NULL)
LEFT JOIN (SELECT DISTINCT package, repo_name, true AS owns FROM prefixes WHERE NOT is_import)
    USING (package, repo_name)
GROUP BY package
