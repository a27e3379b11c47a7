-- Accepted transactions per business day and currency.
-- needs: postings
SELECT created_date, currency, count(*) FILTER (deposit > 0) AS deposit_count,
       count(*) FILTER (withdrawal > 0) AS withdrawal_count, sum(deposit)::DECIMAL(28, 2) AS deposit_amount,
       sum(withdrawal)::DECIMAL(28, 2) AS withdrawal_amount, sum(signed)::DECIMAL(28, 2) AS net_amount,
       max(amount) AS largest_amount, count(DISTINCT account_id) AS active_accounts
FROM postings
GROUP BY created_date, currency
