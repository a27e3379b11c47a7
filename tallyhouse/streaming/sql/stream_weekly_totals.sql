-- Weekly totals of the rows that come within 30 days, and a count of the others.
-- needs: verdicts
SELECT date_trunc('week', created_date)::DATE AS week_start, clean_currency AS currency,
       count(*) FILTER (in_time) AS transaction_count,
       sum(if(in_time AND transaction_type = 'Deposit', amount, 0))::DECIMAL(28, 2) AS deposit_amount,
       sum(if(in_time AND transaction_type = 'Withdrawal', amount, 0))::DECIMAL(28, 2) AS withdrawal_amount,
       count(*) FILTER (NOT in_time) AS too_late_rows
FROM (SELECT *, batch_date - created_date <= 30 AS in_time FROM verdicts)
WHERE is_valid_date AND is_valid_amount AND is_valid_transaction_type
GROUP BY ALL
