-- The order staging table as it stands after each run.
-- needs: runs, coded_orders
WITH checked AS (
    SELECT coded_orders.*,
           concat_ws('; ', if(std_order_status IS NULL, 'Unknown Order Status', NULL),
                     if(order_date < created_date,
                        'Order date occurs before customer creation date', NULL)) AS faults
    FROM coded_orders JOIN src_customers USING (customer_id, extract_ts)
), changed AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, (customer_id, order_date, order_status, faults)::VARCHAR AS content
          FROM checked)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY extract_ts)
)
SELECT * EXCLUDE (extract_ts, faults), extract_ts AS staged_date, faults = '' AS is_valid,
       nullif(faults, '') AS validation_message
FROM runs JOIN changed ON extract_ts <= run_ts
QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY run_ts, order_id)
