-- Accepted transactions with their currency's status and the amount in dollars.
-- needs: postings
SELECT batch_date, transaction_id, amount, currency,
       CASE WHEN currency = '' THEN 'MISSING' WHEN currency_code IS NULL THEN 'UNKNOWN'
            WHEN is_supported THEN 'SUPPORTED' ELSE 'UNSUPPORTED' END AS currency_status,
       if(currency_status = 'SUPPORTED', round(amount::DECIMAL(24, 2) * usd_rate, 2), NULL)::DECIMAL(28, 2)
           AS usd_amount
FROM postings LEFT JOIN currencies ON currency = currency_code
