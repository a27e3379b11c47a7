-- Rejected transactions that can be repaired without asking the sender.
-- needs: verdicts
WITH respelt AS (
    SELECT * REPLACE (CASE lower(trim(transaction_type, ' ' || chr(9) || chr(160)))
                      WHEN 'deposit' THEN 'Deposit' WHEN 'withdrawal' THEN 'Withdrawal' END AS transaction_type)
    FROM verdicts
    WHERE NOT is_valid_record AND is_valid_transaction_id AND is_valid_date
      AND regexp_full_match(trim(raw_amount, ' '), '[+-]?[0-9]+(\.[0-9]{1,2})?')
)
SELECT transaction_id, batch_date, account_id, created_date, abs(amount) AS amount, currency, transaction_type,
       count(*) AS rejected_rows,
       concat_ws('|', if(bool_or(raw_amount <> trim(raw_amount, ' +')), 'AMOUNT_FORMAT', NULL),
                 if(min(respelt.amount) < 0, 'WITHDRAWAL_SIGN', NULL),
                 if(bool_and(is_valid_transaction_type), NULL, 'TYPE_SPELLING'),
                 if(count(*) > 1, 'COPIES_DROPPED', NULL)) AS repairs
FROM respelt
WHERE transaction_type = 'Deposit' AND amount > 0 OR transaction_type = 'Withdrawal' AND amount <> 0
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING count(*) = max(transaction_id_count)
