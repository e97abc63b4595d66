-- uses: offers
SELECT product_id FROM offers
