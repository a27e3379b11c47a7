-- The records of every delivered CSV file, whatever its header.
-- needs: csv_lines
SELECT nullif(fields[1], '') AS transaction_id, nullif(fields[2], '') AS account_id,
       nullif(fields[3], '') AS created_date, nullif(fields[4], '') AS amount,
       nullif(fields[5], '') AS currency, nullif(fields[6], '') AS transaction_type,
       file_path AS source_file, batch_date
FROM csv_lines
WHERE line_no > 1 AND NOT regexp_full_match(line, '\s*')
