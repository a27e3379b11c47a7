-- Staged lines and their facts, totalled by what stands in the lines' way now.
-- needs: fact_sales_load
SELECT coalesce(obstacle, 'QUALIFIES') AS line_status, count(*) AS staged_lines,
       sum(l.quantity * l.unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS staged_amount, count(sales_key) AS fact_rows,
       coalesce(sum(sales_amount), 0)::DECIMAL(28, 2) AS fact_amount
FROM lines_by_run l LEFT JOIN fact_sales_load USING (order_item_id)
WHERE run_ts = (SELECT max(run_ts) FROM runs)
GROUP BY ALL
