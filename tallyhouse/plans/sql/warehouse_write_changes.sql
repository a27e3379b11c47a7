-- Each table after each run, compared column by column with the run before.
-- needs: customers_by_run, products_by_run, facts_by_run
WITH states AS (
    SELECT 'stg_customers' AS table_name, run_ts, customer_id AS row_id, 0 AS version_no,
           'first_name last_name email created_date staged_date is_valid validation_message' AS names,
           [first_name, last_name, email, created_date::VARCHAR, staged_date::VARCHAR, is_valid::VARCHAR,
            validation_message] AS content
    FROM customers_by_run
    UNION ALL
    SELECT 'stg_products', run_ts, product_id, 0,
           'product_name category price creation_date std_category staged_date is_valid validation_message',
           [product_name, category, price::VARCHAR, creation_date::VARCHAR, std_category, staged_date::VARCHAR,
            is_valid::VARCHAR, validation_message]
    FROM products_by_run
    UNION ALL
    SELECT 'stg_orders', run_ts, order_id, 0,
           'customer_id order_date order_status std_order_status staged_date is_valid validation_message',
           [customer_id::VARCHAR, order_date::VARCHAR, order_status, std_order_status, staged_date::VARCHAR,
            is_valid::VARCHAR, validation_message]
    FROM orders_by_run
    UNION ALL
    SELECT 'stg_order_items', run_ts, order_item_id, 0,
           'order_id product_id quantity unit_price staged_date is_valid validation_message',
           [order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR, staged_date::VARCHAR,
            is_valid::VARCHAR, validation_message]
    FROM items_by_run
    UNION ALL
    SELECT 'dim_customer', run_ts, customer_id, version_no, 'created_date effective_to is_current',
           [created_date::VARCHAR, effective_to::VARCHAR, is_current::VARCHAR]
    FROM customer_versions_by_run
    UNION ALL
    SELECT 'dim_product', run_ts, product_id, version_no, 'price creation_date effective_to is_current',
           [price::VARCHAR, creation_date::VARCHAR, effective_to::VARCHAR, is_current::VARCHAR]
    FROM product_versions_by_run
    UNION ALL
    SELECT 'dim_date', run_ts, strftime(day, '%Y%m%d')::BIGINT, 0, 'full_date', [day::VARCHAR]
    FROM runs, range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS days(day)
    UNION ALL
    SELECT 'fact_sales', run_ts, order_item_id, 0,
           'order_id customer_key product_key date_key quantity unit_price sales_amount',
           [order_id::VARCHAR, customer_key::VARCHAR, product_key::VARCHAR, date_key::VARCHAR, quantity::VARCHAR,
            unit_price::VARCHAR, sales_amount::VARCHAR]
    FROM facts_by_run
)
SELECT run_ts AS extract_ts, table_name, row_id, version_no, if(earlier IS NULL, 'INSERT', 'UPDATE') AS change_type,
       if(earlier IS NULL, '', array_to_string(list_filter(string_split(names, ' '),
           lambda name, place: content[place] IS DISTINCT FROM earlier[place]), '|')) AS changed_columns
FROM (SELECT *, lag(content) OVER (PARTITION BY table_name, row_id, version_no ORDER BY run_ts) AS earlier FROM states)
WHERE earlier IS DISTINCT FROM content
