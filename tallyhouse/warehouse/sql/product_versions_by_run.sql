-- The product dimension as it stands after each run.
-- needs: products_by_run
WITH applied AS (
    SELECT *, [product_name, std_category] AS tracked FROM products_by_run WHERE is_valid
), opened AS (
    SELECT * EXCLUDE (run_ts), run_ts AS opened_at FROM applied
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY run_ts)
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY opened_at, product_id) AS product_key,
           (row_number() OVER in_time)::INTEGER AS version_no, lead(opened_at) OVER in_time AS effective_to
    FROM runs JOIN opened ON opened_at <= run_ts
    WINDOW in_time AS (PARTITION BY run_ts, product_id ORDER BY opened_at)
)
SELECT v.run_ts, product_key, v.product_id, version_no, v.product_name, v.std_category AS category,
       latest.price, latest.creation_date, if(version_no = 1, v.creation_date, opened_at) AS effective_from,
       effective_to, effective_to IS NULL AS is_current
FROM versions v ASOF JOIN applied latest ON latest.product_id = v.product_id AND latest.run_ts <= v.run_ts
