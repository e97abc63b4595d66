-- uses: prefix_totals
SELECT package, uses FROM prefix_totals WHERE uses > 0
