-- Parsed rows with one flag per rule and the reasons for their rejection.
-- needs: parsed_rows
WITH flagged AS (
    SELECT *, (created_date <= batch_date) IS TRUE AS is_valid_date,
           (amount > 0 AND regexp_full_match(raw_amount, '[0-9]+(\.[0-9]{1,2})?\r?\n?')) IS TRUE AS is_valid_amount,
           (transaction_type IN ('Deposit', 'Withdrawal')) IS TRUE AS is_valid_transaction_type,
           count(*) OVER (PARTITION BY origin, batch_date, transaction_id) AS transaction_id_count,
           (transaction_id <> '') IS TRUE AS is_valid_transaction_id
    FROM parsed_rows
)
SELECT *, transaction_id_count = 1 AS is_unique_transaction_id,
       concat_ws('|', if(is_valid_date, NULL, 'INVALID_DATE'), if(is_valid_amount, NULL, 'INVALID_AMOUNT'),
                 if(is_valid_transaction_type, NULL, 'INVALID_TRANSACTION_TYPE'),
                 if(transaction_id_count = 1, NULL, 'DUPLICATE_TRANSACTION_ID'),
                 if(is_valid_transaction_id, NULL, 'INVALID_TRANSACTION_ID')) AS rejection_reasons,
       rejection_reasons = '' AS is_valid_record,
       coalesce(upper(trim(currency, ' ')), '') AS clean_currency
FROM flagged
