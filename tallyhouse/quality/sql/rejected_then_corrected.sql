-- Each rejected id and the first later batch that accepted it.
-- needs: verdicts
WITH rejected AS (
    SELECT transaction_id, count(*) AS rejected_rows, min(batch_date) AS first_rejected_batch
    FROM verdicts
    WHERE NOT is_valid_record AND is_valid_transaction_id
    GROUP BY transaction_id
)
SELECT r.*, min(a.batch_date) AS corrected_batch,
       (min(a.batch_date) - first_rejected_batch)::INTEGER AS days_to_correct
FROM rejected r
LEFT JOIN (FROM verdicts WHERE is_valid_record) a
    ON a.transaction_id = r.transaction_id AND a.batch_date > first_rejected_batch
GROUP BY r.transaction_id, rejected_rows, first_rejected_batch
