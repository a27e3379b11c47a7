-- The ids that an earlier batch had already delivered.
-- needs: sent_records
WITH batches AS (
    SELECT id, batch_date, count(*) AS row_count, bool_and(first_sent < batch_date) AS is_exact_resend
    FROM (SELECT *, min(batch_date) OVER (PARTITION BY id, content) AS first_sent FROM sent_records)
    WHERE id <> ''
    GROUP BY id, batch_date
)
SELECT this.id AS transaction_id, this.batch_date, min(earlier.batch_date) AS first_batch_date,
       max(earlier.batch_date) AS previous_batch_date, this.row_count, this.is_exact_resend
FROM batches this JOIN batches earlier ON earlier.id = this.id AND earlier.batch_date < this.batch_date
GROUP BY ALL
