-- uses: prefix_totals
SELECT package, uses, help, ln(uses) * ln(help) AS score FROM prefix_totals WHERE uses >= 2 AND help >= 2
