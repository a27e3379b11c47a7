-- Each CSV file's header, its verdict and that of its batch.
-- needs: csv_lines
SELECT *, bool_and(is_valid) OVER (PARTITION BY batch_date) AS batch_is_loadable
FROM (
    SELECT file_path, batch_date, array_to_string(fields, ',') AS received_header,
           fields = ['TransactionId', 'AccountId', 'CreatedDate', 'Amount', 'Currency', 'TransactionType']
               AS is_valid
    FROM csv_lines
    WHERE line_no = 1
)
