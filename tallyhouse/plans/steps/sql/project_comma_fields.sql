-- uses: plain_sales
SELECT * EXCLUDE (width) FROM plain_sales WHERE width = 4
