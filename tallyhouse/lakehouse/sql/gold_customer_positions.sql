-- Account balances per holder and currency.
-- needs: postings
WITH holders AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS holder_count
    FROM (SELECT DISTINCT account_id, customer_id FROM accounts)
), balances AS (
    SELECT account_id, currency, sum(signed) AS net FROM postings GROUP BY ALL
)
SELECT customer_id, currency, count(*) AS account_count, sum(net)::DECIMAL(28, 2) AS balance,
       sum(if(holder_count > 1, net, 0))::DECIMAL(28, 2) AS joint_balance
FROM balances JOIN holders USING (account_id)
GROUP BY customer_id, currency
