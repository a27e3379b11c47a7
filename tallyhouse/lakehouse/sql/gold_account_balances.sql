-- End-of-day balances per account and currency.
-- needs: postings
SELECT account_id, currency, created_date, count(*) AS transaction_count,
       sum(signed)::DECIMAL(28, 2) AS net_amount,
       (sum(sum(signed)) OVER (PARTITION BY account_id, currency ORDER BY created_date))::DECIMAL(28, 2)
           AS closing_balance
FROM postings
WHERE account_id IS NOT NULL
GROUP BY account_id, currency, created_date
