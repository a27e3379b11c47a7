-- The order staging table after the last run.
-- needs: orders_by_run
SELECT * EXCLUDE (run_ts) FROM orders_by_run WHERE run_ts = (SELECT max(run_ts) FROM runs)
