-- What readers see of each batch while the latest is stopped, restarted and rerun.
-- needs: silver_reconcile_counts
WITH phases AS (
    SELECT *, unnest(['stopped', 'restarted', 'rerun']) AS phase,
           batch_date = (SELECT max(batch_date) FROM raw_transactions) AS is_latest
    FROM silver_reconcile_counts
)
SELECT phase, batch_date, if(is_latest AND phase = 'stopped', 0, accepted_rows) AS accepted_rows,
       if(is_latest AND phase = 'stopped', 0, rejected_rows) AS rejected_rows
FROM phases
