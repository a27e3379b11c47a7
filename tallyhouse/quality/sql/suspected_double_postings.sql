-- Accepted transactions that are alike in everything but their id.
-- needs: postings
SELECT account_id, currency, created_date, transaction_type, amount,
       count(DISTINCT transaction_id) AS transaction_ids, min(transaction_id) AS first_transaction_id,
       max(transaction_id) AS last_transaction_id, amount::DECIMAL(28, 2) * (transaction_ids - 1) AS excess_amount
FROM postings
WHERE account_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING transaction_ids > 1
