-- The inherited customer history with the first extract applied.
-- needs: customers_by_run
WITH incoming AS (
    SELECT * FROM customers_by_run WHERE is_valid AND run_ts = (SELECT min(extract_ts) FROM src_customers)
), compared AS (
    SELECT d.* REPLACE (coalesce(i.created_date, d.created_date) AS created_date), run_ts,
           run_ts IS NOT NULL AND is_current
               AND [coalesce(d.first_name, ''), d.last_name, coalesce(d.email, '')]
                <> [coalesce(i.first_name, ''), i.last_name, i.email] AS closes
    FROM legacy_dim_customer d LEFT JOIN incoming i ON i.customer_id = d.customer_id
)
SELECT customer_key, customer_key AS prior_key, customer_id, first_name, last_name, email, created_date,
       effective_from, if(closes, run_ts, effective_to) AS effective_to,
       is_current AND NOT closes AS is_current
FROM compared
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM compared) + row_number() OVER (ORDER BY customer_id), NULL,
       customer_id, first_name, last_name, email, created_date,
       if(customer_id IN (SELECT customer_id FROM compared), run_ts, created_date), NULL, true
FROM incoming
WHERE customer_id NOT IN (SELECT customer_id FROM compared WHERE is_current AND NOT closes)
