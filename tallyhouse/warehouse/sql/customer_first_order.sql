-- Each customer's earliest order within each extract.
SELECT customer_id, extract_ts, created_date, min(order_date) AS earliest_order_date,
       count(order_id) AS order_count, (created_date > min(order_date)) IS TRUE AS created_after_first_order
FROM src_customers LEFT JOIN src_orders USING (customer_id, extract_ts)
GROUP BY customer_id, extract_ts, created_date
