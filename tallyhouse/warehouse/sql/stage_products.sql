-- The product staging table after the last run.
-- needs: products_by_run
SELECT * EXCLUDE (run_ts) FROM products_by_run WHERE run_ts = (SELECT max(run_ts) FROM runs)
