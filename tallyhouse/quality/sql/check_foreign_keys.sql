-- How many child rows lack their parent.
WITH children (check_name, id, has_parent) AS (
    SELECT 'order_customer', customer_id::VARCHAR,
        EXISTS (FROM src_customers p WHERE p.customer_id = c.customer_id AND p.extract_ts = c.extract_ts)
    FROM src_orders c
    UNION ALL SELECT 'item_order', order_id::VARCHAR,
        EXISTS (FROM src_orders p WHERE p.order_id = c.order_id AND p.extract_ts = c.extract_ts)
    FROM src_order_items c
    UNION ALL SELECT 'item_product', product_id::VARCHAR,
        EXISTS (FROM src_products p WHERE p.product_id = c.product_id AND p.extract_ts = c.extract_ts)
    FROM src_order_items c
    UNION ALL SELECT 'account_customer', customer_id::VARCHAR,
        EXISTS (FROM src_customers p WHERE p.customer_id = c.customer_id)
    FROM accounts c
    UNION ALL SELECT 'ledger_account', account_id::VARCHAR,
        EXISTS (FROM accounts p WHERE p.account_id = c.account_id)
    FROM ledger_transactions c
    UNION ALL SELECT 'raw_account', account_id::VARCHAR,
        EXISTS (FROM accounts p WHERE p.account_id = c.account_id)
    FROM raw_transactions c
)
SELECT check_name, count(id) AS checked_rows, count(id) FILTER (NOT has_parent) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT has_parent) AS missing_ids, orphan_rows = 0 AS passed
FROM (SELECT unnest(['order_customer', 'item_order', 'item_product', 'account_customer', 'ledger_account',
                     'raw_account']) AS check_name)
LEFT JOIN children USING (check_name)
GROUP BY check_name
