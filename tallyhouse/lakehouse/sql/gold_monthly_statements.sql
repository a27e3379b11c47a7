-- Statements from March to August 2026 for every account and currency.
-- needs: postings
WITH seen_from_each_month AS (
    SELECT *, date_trunc('month', created_date) AS posted_in,
           unnest(generate_series(DATE '2026-03-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM postings
    WHERE account_id IS NOT NULL AND created_date < DATE '2026-09-01'
)
SELECT account_id, currency, month_start,
       sum(if(posted_in < month_start, signed, 0))::DECIMAL(28, 2) AS opening_balance,
       count(*) FILTER (posted_in = month_start) AS transaction_count,
       sum(if(posted_in = month_start, deposit, 0))::DECIMAL(28, 2) AS deposit_amount,
       sum(if(posted_in = month_start, withdrawal, 0))::DECIMAL(28, 2) AS withdrawal_amount,
       sum(if(posted_in <= month_start, signed, 0))::DECIMAL(28, 2) AS closing_balance
FROM seen_from_each_month
GROUP BY account_id, currency, month_start
