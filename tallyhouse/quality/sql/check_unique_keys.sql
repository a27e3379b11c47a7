-- How often each table's expected key repeats.
WITH sizes (table_name, size) AS (
    SELECT 'src_customers', count(*) FROM src_customers GROUP BY customer_id, extract_ts
    UNION ALL SELECT 'src_products', count(*) FROM src_products GROUP BY product_id, extract_ts
    UNION ALL SELECT 'src_orders', count(*) FROM src_orders GROUP BY order_id, extract_ts
    UNION ALL SELECT 'src_order_items', count(*) FROM src_order_items GROUP BY order_item_id, extract_ts
    UNION ALL SELECT 'legacy_dim_customer', count(*) FROM legacy_dim_customer GROUP BY customer_key
    UNION ALL SELECT 'accounts', count(*) FROM accounts GROUP BY account_id
    UNION ALL SELECT 'ledger_transactions', count(*) FROM ledger_transactions GROUP BY transaction_id
    UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions GROUP BY transaction_id, batch_date
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS distinct_keys,
       count(*) FILTER (size > 1) AS repeated_keys, sum(if(size > 1, size, 0))::BIGINT AS rows_in_repeats,
       repeated_keys = 0 AS passed
FROM (SELECT unnest(['src_customers', 'src_products', 'src_orders', 'src_order_items',
                     'legacy_dim_customer', 'accounts', 'ledger_transactions',
                     'raw_transactions']) AS table_name)
LEFT JOIN sizes USING (table_name)
GROUP BY table_name
