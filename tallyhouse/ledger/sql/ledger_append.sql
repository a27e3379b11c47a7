-- The ledger and the newly accepted transactions.
-- needs: postings
SELECT *, 'ledger' AS origin FROM ledger_transactions
UNION ALL
SELECT transaction_id, account_id, signed, 'silver' FROM postings WHERE account_id IS NOT NULL
