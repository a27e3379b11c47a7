-- The postings without an account.
SELECT * FROM ledger_transactions ANTI JOIN accounts USING (account_id)
