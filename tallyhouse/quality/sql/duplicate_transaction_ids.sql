-- The ids repeated within a batch.
-- needs: sent_records
SELECT batch_date, coalesce(id, '') AS transaction_id, id IS NULL AS is_null_id, count(*) AS row_count,
       count(DISTINCT content) AS variants, count(DISTINCT source_file) AS source_files
FROM sent_records
GROUP BY batch_date, id
HAVING count(*) > 1
