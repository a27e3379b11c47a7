-- Bronze rows with their trimmed id and all else that they say as one value.
SELECT trim(transaction_id, ' ') AS id, batch_date, source_file,
       [coalesce('=' || field, 'null')
        FOR field IN [account_id, created_date, amount, currency, transaction_type]] AS content
FROM raw_transactions
