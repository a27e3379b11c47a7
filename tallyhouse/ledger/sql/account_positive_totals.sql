-- The incoming amounts per account.
SELECT account_id, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM ledger_transactions
WHERE amount > 0
GROUP BY account_id
