-- The order line staging table as it stands after each run.
-- needs: runs
WITH checked AS (
    SELECT *, concat_ws('; ', if(quantity <= 0, 'Quantity must be greater than 0', NULL),
                        if(unit_price <= 0, 'UnitPrice must be greater than 0', NULL)) AS faults
    FROM src_order_items
), changed AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, (order_id, product_id, quantity, unit_price)::VARCHAR AS content
          FROM checked)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_item_id ORDER BY extract_ts)
)
SELECT * EXCLUDE (extract_ts, faults), extract_ts AS staged_date, faults = '' AS is_valid,
       nullif(faults, '') AS validation_message
FROM runs JOIN changed ON extract_ts <= run_ts
QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY run_ts, order_item_id)
