-- The latest accepted row of each transaction.
-- needs: verdicts
SELECT transaction_id, account_id, created_date, amount, currency, transaction_type, batch_date,
       min(batch_date) OVER (PARTITION BY transaction_id) AS first_batch_date
FROM verdicts
WHERE is_valid_record
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY transaction_id)
