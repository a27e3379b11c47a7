-- The product dimension after the last run.
-- needs: product_versions_by_run
SELECT * EXCLUDE (run_ts) FROM product_versions_by_run WHERE run_ts = (SELECT max(run_ts) FROM runs)
