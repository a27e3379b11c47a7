-- The batches in Bronze.
WITH batches AS (
    SELECT batch_date, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
           max(file_rows) AS largest_file_rows, min(ingested_at_utc) AS first_ingested_at,
           max(ingested_at_utc) AS last_ingested_at
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_date, source_file) AS file_rows FROM raw_transactions)
    GROUP BY batch_date
)
SELECT *, EXISTS (FROM batches later WHERE later.batch_date > this.batch_date
                  AND later.first_ingested_at < this.first_ingested_at) AS is_out_of_order
FROM batches this
