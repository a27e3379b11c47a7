-- How each delivered batch fares, and what the layers hold of it.
-- needs: bronze_header_check, checked_rows
WITH batches AS (
    SELECT f.batch_date, count(h.file_path) AS csv_files,
           CASE WHEN count(h.file_path) = 0 THEN 'NO_CSV_FILES'
                WHEN NOT bool_and(h.is_valid) THEN 'BAD_HEADER' END AS failure
    FROM transaction_files f LEFT JOIN bronze_header_check h ON h.file_path = f.file_path
    GROUP BY f.batch_date
)
SELECT batch_date, if(failure IS NULL, 'Success', 'Failed') AS run_status, failure, csv_files,
       count(origin) AS bronze_rows, count(*) FILTER (is_valid_record) AS accepted_rows,
       count(*) FILTER (NOT is_valid_record) AS rejected_rows,
       count(DISTINCT (created_date, transaction_type, clean_currency)) FILTER (is_valid_record) AS gold_rows,
       sum(if(is_valid_record AND transaction_type = 'Deposit', amount, 0))::DECIMAL(28, 2) AS deposit_amount,
       sum(if(is_valid_record AND transaction_type = 'Withdrawal', amount, 0))::DECIMAL(28, 2)
           AS withdrawal_amount
FROM batches LEFT JOIN (SELECT * FROM checked_rows WHERE origin = 'delivered') USING (batch_date)
GROUP BY batch_date, failure, csv_files
