-- What becomes of each CSV file when files are taken one by one.
-- needs: bronze_header_check, csv_records
SELECT file_path, h.batch_date, NOT is_valid AS is_quarantined, count(source_file) AS bronze_rows,
       count(source_file) FILTER (
           (transaction_id || account_id || created_date || amount || currency || transaction_type) IS NULL
       ) AS incomplete_rows
FROM bronze_header_check h LEFT JOIN csv_records ON source_file = if(is_valid, file_path, NULL)
GROUP BY ALL
