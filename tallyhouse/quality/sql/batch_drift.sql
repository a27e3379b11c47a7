-- The total variation distance between each batch and the one before it, feature by feature.
-- needs: verdicts
WITH classed AS (
    SELECT batch_date, unnest(['currency', 'transaction_type', 'amount_digits', 'age_in_days']) AS feature,
           unnest([clean_currency, if(is_valid_transaction_type, transaction_type, 'invalid'),
                   coalesce(length(floor(abs(amount))::BIGINT::VARCHAR)::VARCHAR, 'invalid'),
                   CASE WHEN NOT is_valid_date THEN 'invalid' WHEN batch_date = created_date THEN '0'
                        ELSE (1 << floor(log2(batch_date - created_date))::INTEGER)::VARCHAR END]) AS class
    FROM verdicts
), batches AS (
    SELECT batch_date, lag(batch_date) OVER in_time AS previous_batch_date, count(*) AS size,
           lag(count(*)) OVER in_time AS previous_size
    FROM verdicts GROUP BY batch_date
    WINDOW in_time AS (ORDER BY batch_date)
    QUALIFY previous_batch_date IS NOT NULL
), gains AS (
    SELECT b.batch_date, previous_batch_date, feature, class, size * previous_size AS scale,
           count_if(c.batch_date = b.batch_date) * previous_size - count_if(c.batch_date < b.batch_date) * size AS gain
    FROM batches b JOIN classed c ON c.batch_date BETWEEN previous_batch_date AND b.batch_date
    GROUP BY 1, 2, 3, 4, size, previous_size
)
SELECT batch_date, previous_batch_date, feature, sum(abs(gain) / scale) / 2 AS distance,
       last(class ORDER BY gain, class) AS most_grown_class
FROM gains
GROUP BY ALL
