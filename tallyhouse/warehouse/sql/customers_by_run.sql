-- The customer staging table as it stands after each run.
-- needs: runs, customer_first_order
WITH checked AS (
    SELECT customer_id, first_name, last_name, lower(trim(email, ' ')) AS email, created_date, extract_ts,
           concat_ws('; ', if(email IS NULL, 'Email is missing', NULL),
                     if(created_after_first_order,
                        'Customer creation date occurs after first order date', NULL)) AS faults
    FROM src_customers JOIN customer_first_order USING (customer_id, extract_ts, created_date)
), changed AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, (coalesce(first_name, ''), last_name, coalesce(email, ''),
                    created_date, faults)::VARCHAR AS content
          FROM checked)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY extract_ts)
)
SELECT * EXCLUDE (extract_ts, faults), extract_ts AS staged_date, faults = '' AS is_valid,
       nullif(faults, '') AS validation_message
FROM runs JOIN changed ON extract_ts <= run_ts
QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY run_ts, customer_id)
