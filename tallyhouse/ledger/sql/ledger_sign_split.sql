-- Postings by the side of zero that they are on.
SELECT 'negative' AS side, * FROM ledger_transactions WHERE amount < 0
UNION ALL
SELECT 'nonnegative', * FROM ledger_transactions WHERE amount >= 0
