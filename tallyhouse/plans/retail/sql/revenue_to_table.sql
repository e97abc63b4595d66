-- uses: ascii_revenue
SELECT * FROM ascii_revenue
