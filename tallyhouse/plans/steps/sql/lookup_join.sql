-- uses: most_used_prefixes
SELECT package, help, uses FROM most_used_prefixes WHERE help > 0
