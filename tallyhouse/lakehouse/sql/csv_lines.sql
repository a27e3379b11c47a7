-- Every line of every delivered CSV file, split into fields without their enclosing quotes.
WITH files AS (
    SELECT file_path, batch_date,
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
    FROM transaction_files
    WHERE ends_with(file_path, '.csv')
), numbered AS (
    SELECT file_path, batch_date, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
)
SELECT *, [regexp_replace(field, '^"(.*)"$', '\1')
           FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM numbered
