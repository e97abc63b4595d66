-- uses: imports, package_nodes
SELECT DISTINCT package AS source, imported_package AS target
FROM imports JOIN file_facts USING (file_id)
WHERE package <> imported_package AND imported_package IN (SELECT package FROM package_nodes)
