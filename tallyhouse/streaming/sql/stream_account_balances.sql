-- Balances from the distinct postings.
SELECT account_id, count(*) AS posting_count, sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS inflow,
       sum(if(amount < 0, -amount, 0))::DECIMAL(28, 2) AS outflow,
       (inflow - outflow)::DECIMAL(28, 2) AS balance
FROM (SELECT DISTINCT * FROM ledger_transactions)
GROUP BY account_id
