-- uses: plain_revenue
SELECT * FROM plain_revenue
