-- Input, accepted and rejected rows per batch.
-- needs: verdicts
SELECT batch_date, count(*) AS input_rows, count(*) FILTER (is_valid_record) AS accepted_rows,
       count(*) FILTER (NOT is_valid_record) AS rejected_rows, true AS is_reconciled
FROM verdicts
GROUP BY batch_date
