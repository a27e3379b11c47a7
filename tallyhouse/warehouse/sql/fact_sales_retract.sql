-- The sales journal: each fact that is supported after a run, compared with what was supported after the run before.
-- needs: facts_by_run
WITH in_source AS (
    SELECT run_ts, order_item_id FROM runs JOIN src_order_items
        ON extract_ts = (SELECT max(extract_ts) FROM src_order_items WHERE extract_ts <= run_ts)
), judged AS (
    SELECT run_ts, order_item_id, if(s.run_ts IS NULL, 'GONE_FROM_SOURCE', obstacle) AS reason,
           if(reason IS NULL, struct_pack(f.order_id, f.customer_key, f.customer_id, f.customer_version_no,
               f.product_key, f.product_id, f.product_version_no, f.date_key, f.quantity, f.unit_price,
               f.sales_amount), NULL) AS supported
    FROM facts_by_run f JOIN lines_by_run USING (run_ts, order_item_id)
    LEFT JOIN in_source s USING (run_ts, order_item_id)
), changed AS (
    SELECT *, lag(supported) OVER (PARTITION BY order_item_id ORDER BY run_ts) AS standing FROM judged
    QUALIFY supported IS DISTINCT FROM standing
), reversed AS (
    SELECT order_item_id, run_ts AS extract_ts, 'REVERSAL' AS entry_type, coalesce(reason, 'CHANGED') AS reason,
           standing.*
    FROM changed WHERE standing IS NOT NULL
)
SELECT * REPLACE (-quantity AS quantity, -sales_amount AS sales_amount) FROM reversed
UNION ALL
SELECT order_item_id, run_ts, 'SALE', NULL, supported.* FROM changed WHERE supported IS NOT NULL
