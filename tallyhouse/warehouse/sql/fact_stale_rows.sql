-- The facts that the latest source no longer supports, and why.
-- needs: fact_sales_load
WITH in_source AS (
    SELECT order_item_id FROM src_order_items WHERE extract_ts = (SELECT max(extract_ts) FROM src_order_items)
)
SELECT order_item_id, f.order_id, f.date_key, sales_amount,
       if(order_item_id IN (SELECT * FROM in_source), obstacle, 'GONE_FROM_SOURCE') AS reason
FROM fact_sales_load f JOIN lines_by_run USING (order_item_id)
WHERE run_ts = (SELECT max(run_ts) FROM runs)
  AND (obstacle IS NOT NULL OR order_item_id NOT IN (SELECT * FROM in_source))
