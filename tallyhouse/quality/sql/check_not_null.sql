-- Null and blank values per source column.
WITH counted AS (
    SELECT 'src_customers' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM src_customers
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_products' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM src_products
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_orders' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM src_orders
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_order_items' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM src_order_items
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_transactions' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM raw_transactions
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       table_name || '.' || column_name NOT IN (
           'src_customers.first_name', 'src_customers.email', 'raw_transactions.created_date',
           'raw_transactions.amount', 'raw_transactions.currency', 'raw_transactions.transaction_type'
       ) AS is_required,
       counts[1] AS row_count, counts[1] - counts[2] AS null_rows, counts[2] - counts[3] AS blank_rows,
       NOT is_required OR null_rows = 0 AS passed
FROM counted
