-- The pairs of products that share at least three orders.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM src_order_items
          WHERE extract_ts = (SELECT max(extract_ts) FROM src_order_items) AND quantity > 0 AND unit_price > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.product_orders * b.product_orders)
           AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.product_orders, b.product_orders
HAVING count(*) >= 3
