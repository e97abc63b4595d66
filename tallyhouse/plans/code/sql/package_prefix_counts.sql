-- uses: prefix_totals
SELECT * FROM prefix_totals
