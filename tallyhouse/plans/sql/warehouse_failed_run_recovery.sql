-- The published tables after each attempt, the first one at the last extract failing.
-- needs: facts_by_run
WITH numbered AS (
    SELECT run_ts, row_number() OVER in_time AS run_no, lag(run_ts) OVER in_time AS previous_ts,
           lead(run_ts) OVER in_time IS NULL AS is_last
    FROM runs
    WINDOW in_time AS (ORDER BY run_ts)
), attempts AS (
    SELECT run_no + retry AS run_id, run_ts AS extract_ts, is_last AND retry = 0 AS fails,
           if(fails, previous_ts, run_ts) AS shown
    FROM (SELECT *, unnest(if(is_last, [0, 1, 2], [0])) AS retry FROM numbered)
)
SELECT run_id, extract_ts, if(fails, 'Failed', 'Success') AS run_status,
       if(fails, 'StartDate cannot be after EndDate.', NULL) AS error_message,
       (SELECT count(*) FROM orders_by_run WHERE run_ts = shown) AS staged_orders,
       (SELECT count(*) FROM items_by_run WHERE run_ts = shown) AS staged_items,
       (SELECT count(*) FROM customer_versions_by_run WHERE run_ts = shown) AS customer_versions,
       (SELECT count(*) FROM product_versions_by_run WHERE run_ts = shown) AS product_versions,
       (SELECT count(*) FROM facts_by_run WHERE run_ts = shown) AS fact_rows,
       coalesce((SELECT sum(f.sales_amount) FROM facts_by_run f WHERE run_ts = shown), 0)::DECIMAL(28, 2)
           AS sales_amount
FROM attempts
