-- The customer dimension after the last run.
-- needs: customer_versions_by_run
SELECT * EXCLUDE (run_ts) FROM customer_versions_by_run WHERE run_ts = (SELECT max(run_ts) FROM runs)
