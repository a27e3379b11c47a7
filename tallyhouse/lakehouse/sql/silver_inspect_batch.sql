-- The verdicts on one batch, numbered in id order.
-- needs: verdicts
SELECT row_number() OVER (ORDER BY transaction_id NULLS FIRST, rejection_reasons) AS row_no, transaction_id,
       is_valid_transaction_id, is_unique_transaction_id, is_valid_record, rejection_reasons
FROM verdicts
WHERE batch_date = DATE '2026-09-01'
