-- The order line staging table after the last run.
-- needs: items_by_run
SELECT * EXCLUDE (run_ts) FROM items_by_run WHERE run_ts = (SELECT max(run_ts) FROM runs)
