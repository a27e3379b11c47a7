-- Accepted rows with a clean currency, a clean account id or none, and a signed amount.
-- needs: verdicts
SELECT transaction_id, nullif(trim(account_id, ' '), '') AS account_id, created_date, amount,
       clean_currency AS currency, transaction_type, batch_date,
       if(transaction_type = 'Deposit', amount, 0) AS deposit,
       if(transaction_type = 'Withdrawal', amount, 0) AS withdrawal,
       if(transaction_type = 'Deposit', amount, -amount) AS signed
FROM verdicts
WHERE is_valid_record
