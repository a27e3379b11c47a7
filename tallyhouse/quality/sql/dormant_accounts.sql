-- The known accounts without an accepted transaction in the 90 days up to the newest batch.
-- needs: postings
SELECT account_id, count(DISTINCT customer_id) AS holders,
       (SELECT max(created_date) FROM postings p WHERE p.account_id = a.account_id) AS last_activity_date,
       ((SELECT max(batch_date) FROM raw_transactions)
           - (SELECT max(created_date) FROM postings p WHERE p.account_id = a.account_id))::INTEGER AS quiet_days
FROM accounts a
WHERE NOT EXISTS (
    SELECT 1 FROM postings p
    WHERE p.account_id = a.account_id AND created_date >= (SELECT max(batch_date) - 90 FROM raw_transactions)
)
GROUP BY account_id
