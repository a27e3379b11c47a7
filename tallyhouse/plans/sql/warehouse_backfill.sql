-- A backfill publishes what one run per extract does.
-- needs: warehouse_load
SELECT * FROM warehouse_load
