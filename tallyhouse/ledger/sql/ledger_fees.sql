-- Every posting's fee, after one amount is corrected.
SELECT *, (amount::DECIMAL(19, 2) * 0.01)::DECIMAL(21, 4) AS fee
FROM (SELECT transaction_id, if(transaction_id = 'LG000000000001', 300.00, amount) AS amount
      FROM ledger_transactions)
