-- The accounts whose total exceeds 300.
-- needs: account_totals
SELECT * FROM account_totals WHERE total_amount > 300
