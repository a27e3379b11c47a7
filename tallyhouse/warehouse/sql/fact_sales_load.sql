-- The fact table after the last run.
-- needs: facts_by_run
SELECT row_number() OVER (ORDER BY first_run_ts, order_item_id) AS sales_key, * EXCLUDE (run_ts, first_run_ts)
FROM facts_by_run
WHERE run_ts = (SELECT max(run_ts) FROM runs)
