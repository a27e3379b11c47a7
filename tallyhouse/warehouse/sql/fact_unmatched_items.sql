-- The staged lines without a fact, and why.
-- needs: fact_sales_load
SELECT order_item_id, order_id, product_id,
       (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS line_amount, obstacle AS reason
FROM lines_by_run ANTI JOIN fact_sales_load USING (order_item_id)
WHERE run_ts = (SELECT max(run_ts) FROM runs)
