-- uses: most_used_prefixes
SELECT package, uses FROM most_used_prefixes
