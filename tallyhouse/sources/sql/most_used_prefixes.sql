-- uses: prefix_totals
SELECT * FROM prefix_totals WHERE uses > 0 ORDER BY uses DESC, package LIMIT 1000
