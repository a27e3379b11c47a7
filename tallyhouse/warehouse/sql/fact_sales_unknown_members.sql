-- Every valid line with a day in the calendar as it last qualified, with -1 for a version that was not found.
-- needs: lines_by_run
WITH qualifying AS (
    SELECT run_ts, order_item_id, order_id, coalesce(customer_key, -1) AS customer_key, o.customer_id,
           customer_version_no, coalesce(product_key, -1) AS product_key, product_id, product_version_no, date_key,
           quantity, unit_price, (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(12, 2) AS sales_amount
    FROM lines_by_run JOIN orders_by_run o USING (run_ts, order_id)
    WHERE obstacle IS NULL OR obstacle IN ('NO_CUSTOMER_VERSION', 'NO_PRODUCT_VERSION')
), compared AS (
    SELECT *, lag(customer_key) OVER in_time = -1 AND customer_key <> -1
              OR lag(product_key) OVER in_time = -1 AND product_key <> -1 AS is_rekeyed
    FROM qualifying
    WINDOW in_time AS (PARTITION BY order_item_id ORDER BY run_ts)
), final AS (
    SELECT * EXCLUDE (run_ts, is_rekeyed), min(run_ts) OVER whole AS first_extract_ts,
           max(run_ts) FILTER (is_rekeyed) OVER whole AS rekeyed_extract_ts
    FROM compared
    WINDOW whole AS (PARTITION BY order_item_id)
    QUALIFY run_ts = max(run_ts) OVER whole
)
SELECT row_number() OVER (ORDER BY first_extract_ts, order_item_id) AS sales_key, * FROM final
