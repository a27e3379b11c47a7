-- Daily totals computed from all batches at once.
-- needs: postings
SELECT created_date, currency, count(*) AS transaction_count, sum(signed)::DECIMAL(28, 2) AS net_amount,
       count(DISTINCT batch_date) AS contributing_batches, max(batch_date) AS last_batch_date
FROM postings
GROUP BY created_date, currency
