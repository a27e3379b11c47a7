-- Each distinct record that has an id.
SELECT DISTINCT trim(transaction_id, ' ') AS transaction_id, account_id, created_date, amount, currency,
       trim(transaction_type, ' ') AS transaction_type
FROM raw_transactions
WHERE trim(transaction_id, ' ') <> ''
