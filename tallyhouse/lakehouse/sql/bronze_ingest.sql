-- The records of the batches in which every header is right.
-- needs: csv_records, bronze_header_check
SELECT * FROM csv_records
WHERE batch_date IN (SELECT batch_date FROM bronze_header_check WHERE batch_is_loadable)
