-- Monthly totals against the calendar month before.
-- needs: postings
WITH months AS (
    SELECT date_trunc('month', created_date)::DATE AS month_start, currency, transaction_type,
           count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM postings
    GROUP BY ALL
)
SELECT this.*, earlier.total_amount AS previous_amount,
       (this.total_amount - earlier.total_amount)::DECIMAL(28, 2) AS change_amount,
       change_amount::DOUBLE / previous_amount::DOUBLE AS change_ratio
FROM months this
LEFT JOIN months earlier
    ON earlier.currency = this.currency AND earlier.transaction_type = this.transaction_type
   AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
