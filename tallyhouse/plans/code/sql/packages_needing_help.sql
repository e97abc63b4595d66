-- uses: most_used_prefixes
SELECT package, uses, help, ln(uses) * ln(help) AS score FROM most_used_prefixes WHERE uses >= 2 AND help >= 2
