-- Monthly figures from the end-of-day balance of every single day, up to the month of the newest transaction.
-- needs: gold_account_balances
WITH days AS (
    SELECT account_id, currency,
           unnest(generate_series(date_trunc('month', min(created_date)),
                                  (SELECT last_day(max(created_date)) FROM gold_account_balances),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM gold_account_balances
    GROUP BY account_id, currency
), balances AS (
    SELECT d.account_id, d.currency, date_trunc('month', day)::DATE AS month_start,
           coalesce(closing_balance, 0) AS balance
    FROM days d
    ASOF LEFT JOIN gold_account_balances b
        ON b.account_id = d.account_id AND b.currency = d.currency AND b.created_date <= day
)
SELECT account_id, currency, month_start,
       ((sign(sum(balance)) * ((abs(sum(balance) * 200)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(28, 0)
           * 0.01)::DECIMAL(28, 2) AS average_balance,
       min(balance) AS lowest_balance, count(*) FILTER (balance < 0) AS overdrawn_days
FROM balances
GROUP BY ALL
