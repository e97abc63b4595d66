-- uses: prefix_totals
SELECT package, help FROM prefix_totals WHERE help > 0
