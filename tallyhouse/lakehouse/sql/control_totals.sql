-- Readable amounts that came in, were accepted and were rejected.
-- needs: verdicts
SELECT batch_date, clean_currency AS currency, count(*) AS input_rows,
       count(*) - count(amount) AS unreadable_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS input_amount,
       coalesce(sum(amount) FILTER (is_valid_record), 0)::DECIMAL(28, 2) AS accepted_amount,
       coalesce(sum(amount) FILTER (NOT is_valid_record), 0)::DECIMAL(28, 2) AS rejected_amount
FROM verdicts
GROUP BY batch_date, clean_currency
