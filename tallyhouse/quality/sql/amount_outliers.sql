-- Amounts more than ten median deviations above their account's median.
-- needs: postings
WITH medians AS (
    SELECT account_id, currency, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM postings
    GROUP BY ALL
    HAVING count(*) >= 20
), usual AS (
    SELECT account_id, currency, median_amount,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2] AS median_deviation
    FROM postings JOIN medians USING (account_id, currency)
    GROUP BY ALL
)
SELECT batch_date, transaction_id, account_id, currency, amount, median_amount,
       median_deviation::DECIMAL(18, 2) AS median_deviation
FROM postings JOIN usual USING (account_id, currency)
WHERE amount > median_amount + 10 * usual.median_deviation::DECIMAL(28, 2)
