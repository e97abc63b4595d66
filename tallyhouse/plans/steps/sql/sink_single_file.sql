-- uses: most_used_prefixes
SELECT nullif(package, '') AS package, uses FROM most_used_prefixes
