-- How late each batch's accepted rows are.
-- needs: postings
WITH batches AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous_batch
    FROM (SELECT DISTINCT batch_date FROM raw_transactions)
), profiles AS (
    SELECT batch_date, count(*) AS accepted_rows, count(*) FILTER (created_date <= previous_batch) AS late_rows,
           count(DISTINCT created_date) FILTER (created_date <= previous_batch) AS restated_days,
           list_sort(list((batch_date - created_date)::INTEGER)) AS lags
    FROM postings JOIN batches USING (batch_date)
    GROUP BY batch_date
)
SELECT * EXCLUDE (lags), lags[(accepted_rows + 1) // 2] AS median_lag_days,
       lags[(99 * accepted_rows + 99) // 100] AS p99_lag_days, lags[accepted_rows] AS max_lag_days
FROM profiles
