-- Net amount and number of postings per account.
SELECT account_id, sum(amount)::DECIMAL(28, 2) AS total_amount, count(*) AS num_transactions
FROM ledger_transactions
GROUP BY account_id
