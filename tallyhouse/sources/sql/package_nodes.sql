-- uses: file_facts
SELECT package, sum(help) AS help FROM file_facts WHERE package IS NOT NULL GROUP BY package
