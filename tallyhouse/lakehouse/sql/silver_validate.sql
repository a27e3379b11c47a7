-- Every Bronze row with its flags, verdict and reasons.
-- needs: verdicts
SELECT transaction_id, account_id, created_date, amount, raw_amount, transaction_type, batch_date,
       is_valid_date, is_valid_amount, is_valid_transaction_type, transaction_id_count,
       is_unique_transaction_id, is_valid_transaction_id, is_valid_record, rejection_reasons
FROM verdicts
