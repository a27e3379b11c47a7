-- The newest row of each order.
-- needs: coded_orders
SELECT order_id, customer_id, order_date, order_status, std_order_status, extract_ts,
       min(extract_ts) OVER (PARTITION BY order_id) AS first_extract_ts
FROM coded_orders
QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY order_id)
