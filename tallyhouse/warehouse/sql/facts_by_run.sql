-- The fact table as it stands after each run: every line as it last qualified.
-- needs: lines_by_run
SELECT runs.run_ts, l.* EXCLUDE (run_ts, obstacle),
       (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(12, 2) AS sales_amount,
       min(l.run_ts) OVER same_fact AS first_run_ts
FROM runs JOIN lines_by_run l ON l.run_ts <= runs.run_ts
WHERE obstacle IS NULL
WINDOW same_fact AS (PARTITION BY runs.run_ts, order_item_id)
QUALIFY l.run_ts = max(l.run_ts) OVER same_fact
