-- The transactions whose account is missing, unknown or without a known holder.
WITH held AS (
    SELECT account_id FROM accounts JOIN src_customers USING (customer_id)
    WHERE extract_ts = (SELECT max(extract_ts) FROM src_customers)
), trimmed AS (
    SELECT batch_date, source_file, trim(transaction_id, ' ') AS transaction_id,
           trim(account_id, ' ') AS account_id
    FROM raw_transactions
)
SELECT * FROM (
    SELECT *, CASE WHEN account_id IS NULL OR account_id = '' THEN 'MISSING_ACCOUNT_ID'
                   WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'UNKNOWN_ACCOUNT'
                   WHEN account_id NOT IN (SELECT account_id FROM held) THEN 'UNKNOWN_CUSTOMER' END AS reason
    FROM trimmed
)
WHERE reason IS NOT NULL
