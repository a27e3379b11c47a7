-- Runs of serial numbers that were never delivered.
WITH serials AS (
    SELECT DISTINCT upper(rtrim(id, '0123456789')) || ltrim(left(digits, -36), '0') AS series,
           right(digits, 36)::DECIMAL(38, 0) AS number
    FROM (SELECT trim(transaction_id, ' ') AS id, regexp_extract(id, '[0-9]+') AS digits FROM raw_transactions)
    WHERE regexp_full_match(id, '[A-Za-z]*[0-9]+')
)
SELECT series, number + 1 AS first_missing, lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_ids
FROM serials
QUALIFY missing_ids > 0
