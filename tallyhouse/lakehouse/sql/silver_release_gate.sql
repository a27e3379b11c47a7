-- Every row as released, held or rejected. An id is released by the first batch in which nothing speaks against it.
-- needs: verdicts
WITH held AS (
    SELECT account_id FROM accounts JOIN src_customers USING (customer_id)
    WHERE extract_ts = (SELECT max(extract_ts) FROM src_customers)
), checked AS (
    SELECT *, trim(account_id, ' ') AS account,
           concat_ws('|', CASE WHEN coalesce(trim(account_id, ' '), '') = '' THEN 'MISSING_ACCOUNT_ID'
                               WHEN trim(account_id, ' ') NOT IN (SELECT account_id FROM accounts)
                               THEN 'UNKNOWN_ACCOUNT'
                               WHEN trim(account_id, ' ') NOT IN (SELECT * FROM held) THEN 'UNKNOWN_CUSTOMER' END,
                     CASE WHEN clean_currency = '' THEN 'MISSING_CURRENCY'
                          WHEN currency_code IS NULL THEN 'UNKNOWN_CURRENCY'
                          WHEN NOT is_supported THEN 'UNSUPPORTED_CURRENCY' END) AS problems
    FROM verdicts LEFT JOIN currencies ON currency_code = clean_currency
), dated AS (
    SELECT *, min(batch_date) FILTER (is_valid_record AND problems = '') OVER (PARTITION BY transaction_id) AS release
    FROM checked
)
SELECT CASE WHEN NOT is_valid_record THEN 'rejected' WHEN release = batch_date THEN 'released' ELSE 'held' END
           AS dataset,
       batch_date, transaction_id, account AS account_id, created_date, amount, clean_currency AS currency,
       transaction_type,
       if(is_valid_record, concat_ws('|', nullif(problems, ''), if(release < batch_date, 'ALREADY_RELEASED', NULL)),
          rejection_reasons) AS reasons,
       if(is_valid_record AND release < batch_date, release, NULL) AS released_in
FROM dated
