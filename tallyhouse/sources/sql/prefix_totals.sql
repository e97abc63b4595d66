-- uses: prefixes
SELECT package, count(*) FILTER (is_import) AS uses, count(*) FILTER (NOT is_import) AS declaring_files,
    sum(help)::BIGINT AS help
FROM prefixes GROUP BY package
