-- The values of coded columns that are not on their lists.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'src_products' AS table_name, 'category' AS column_name, category AS bad_value FROM src_products
    WHERE lower(trim(category, ' ')) NOT IN ('tech', 'clothing', 'appliance')
    UNION ALL SELECT 'src_orders', 'order_status', order_status FROM src_orders
    WHERE lower(trim(order_status, ' ')) NOT IN ('done', 'pend', 'pending', 'cancel')
    UNION ALL SELECT 'raw_transactions', 'transaction_type', transaction_type FROM raw_transactions
    WHERE trim(transaction_type, ' ') NOT IN ('Deposit', 'Withdrawal')
    UNION ALL SELECT 'accounts', 'account_type', account_type FROM accounts
    WHERE account_type NOT IN ('Checking', 'Savings')
)
GROUP BY ALL
