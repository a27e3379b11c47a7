-- Each accepted row against the nearest earlier accepted row of its id.
-- needs: verdicts
WITH accepted AS (SELECT * FROM verdicts WHERE is_valid_record)
SELECT n.transaction_id, n.batch_date, o.batch_date AS superseded_batch_date,
       concat_ws('|', if(n.account_id IS DISTINCT FROM o.account_id, 'account_id', NULL),
                 if(n.created_date <> o.created_date, 'created_date', NULL), if(n.amount <> o.amount, 'amount', NULL),
                 if(n.currency IS DISTINCT FROM o.currency, 'currency', NULL),
                 if(n.transaction_type <> o.transaction_type, 'transaction_type', NULL)) AS changed_columns,
       o.currency AS superseded_currency, if(o.transaction_type = 'Deposit', o.amount, -o.amount) AS superseded_amount
FROM accepted n ASOF JOIN accepted o ON o.transaction_id = n.transaction_id AND o.batch_date < n.batch_date
