-- Source orders with their standard status.
SELECT *, CASE lower(trim(order_status, ' '))
              WHEN 'done' THEN 'Completed' WHEN 'pend' THEN 'Pending' WHEN 'pending' THEN 'Pending'
              WHEN 'cancel' THEN 'Cancelled' END AS std_order_status
FROM src_orders
