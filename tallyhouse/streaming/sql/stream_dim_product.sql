-- The product dimension without its keys.
-- needs: dim_product_load
SELECT * EXCLUDE (product_key) FROM dim_product_load
