-- uses: imports, package_nodes
SELECT package, imported_package, count(*) AS import_lines, count(DISTINCT file_id) AS importing_files,
    imported_package IN (SELECT package FROM package_nodes) AS in_corpus
FROM imports JOIN file_facts USING (file_id) WHERE package <> imported_package
GROUP BY package, imported_package
