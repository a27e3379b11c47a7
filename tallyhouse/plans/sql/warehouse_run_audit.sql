-- Each table after each run, compared row by row with the run before.
-- needs: customers_by_run, products_by_run, facts_by_run
WITH states AS (
    SELECT 'stg_customers' AS table_name, run_ts, customer_id AS id, staged_date::VARCHAR AS content
    FROM customers_by_run
    UNION ALL SELECT 'stg_products', run_ts, product_id, staged_date::VARCHAR FROM products_by_run
    UNION ALL SELECT 'stg_orders', run_ts, order_id, staged_date::VARCHAR FROM orders_by_run
    UNION ALL SELECT 'stg_order_items', run_ts, order_item_id, staged_date::VARCHAR FROM items_by_run
    UNION ALL SELECT 'dim_customer', run_ts, customer_key, (created_date, is_current)::VARCHAR
    FROM customer_versions_by_run
    UNION ALL SELECT 'dim_product', run_ts, product_key, (price, creation_date, is_current)::VARCHAR
    FROM product_versions_by_run
    UNION ALL SELECT 'dim_date', run_ts, unnest(range(DATE '2027-01-01' - DATE '2024-01-01')), '' FROM runs
    UNION ALL SELECT 'fact_sales', run_ts, order_item_id,
                     (order_id, customer_key, product_key, date_key, quantity, unit_price)::VARCHAR
    FROM facts_by_run
)
SELECT run_ts AS extract_ts, table_name, count(id) FILTER (earlier IS NULL) AS inserted_rows,
       count(id) FILTER (earlier <> content) AS updated_rows,
       count(id) FILTER (earlier = content) AS unchanged_rows, count(id) AS total_rows
FROM (SELECT run_ts, unnest(['stg_customers', 'stg_products', 'stg_orders', 'stg_order_items', 'dim_customer',
                             'dim_product', 'dim_date', 'fact_sales']) AS table_name FROM runs)
LEFT JOIN (SELECT *, lag(content) OVER (PARTITION BY table_name, id ORDER BY run_ts) AS earlier FROM states)
    USING (run_ts, table_name)
GROUP BY run_ts, table_name
