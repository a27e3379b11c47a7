-- The total of each order's valid lines, per extract.
SELECT order_id, extract_ts, customer_id, order_date, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS order_amount
FROM src_orders JOIN src_order_items USING (order_id, extract_ts)
WHERE quantity > 0 AND unit_price > 0
GROUP BY ALL
