-- The customer dimension as it stands after each run.
-- needs: customers_by_run
WITH applied AS (
    SELECT *, [coalesce(first_name, ''), last_name, email] AS tracked FROM customers_by_run WHERE is_valid
), opened AS (
    SELECT * EXCLUDE (run_ts), run_ts AS opened_at FROM applied
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run_ts)
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY opened_at, customer_id) AS customer_key,
           (row_number() OVER in_time)::INTEGER AS version_no, lead(opened_at) OVER in_time AS effective_to
    FROM runs JOIN opened ON opened_at <= run_ts
    WINDOW in_time AS (PARTITION BY run_ts, customer_id ORDER BY opened_at)
)
SELECT v.run_ts, customer_key, v.customer_id, version_no, v.first_name, v.last_name, v.email,
       latest.created_date, if(version_no = 1, v.created_date, opened_at) AS effective_from, effective_to,
       effective_to IS NULL AS is_current
FROM versions v ASOF JOIN applied latest ON latest.customer_id = v.customer_id AND latest.run_ts <= v.run_ts
