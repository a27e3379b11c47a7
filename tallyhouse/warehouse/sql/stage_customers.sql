-- The customer staging table after the last run.
-- needs: customers_by_run
SELECT * EXCLUDE (run_ts) FROM customers_by_run WHERE run_ts = (SELECT max(run_ts) FROM runs)
