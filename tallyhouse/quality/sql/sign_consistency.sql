-- Zero and negative amounts against their transaction type.
-- needs: silver_parse_fields
SELECT batch_date, transaction_id, transaction_type, amount,
       CASE WHEN amount = 0 THEN 'ZERO_AMOUNT' WHEN transaction_type = 'Deposit' THEN 'NEGATIVE_DEPOSIT'
            ELSE 'SIGNED_WITHDRAWAL' END AS finding,
       finding = 'SIGNED_WITHDRAWAL' AS is_consistent
FROM silver_parse_fields
WHERE transaction_type IN ('Deposit', 'Withdrawal') AND amount <= 0
