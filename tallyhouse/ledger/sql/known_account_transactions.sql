-- The postings with an account.
SELECT * FROM ledger_transactions SEMI JOIN accounts USING (account_id)
