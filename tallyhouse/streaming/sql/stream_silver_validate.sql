-- Rows per batch and list of rejection reasons.
-- needs: verdicts
SELECT batch_date, rejection_reasons, count(*) AS row_count FROM verdicts GROUP BY ALL
