-- One warehouse run per extract.
SELECT extract_ts AS run_ts FROM src_customers
UNION SELECT extract_ts FROM src_products
UNION SELECT extract_ts FROM src_orders
UNION SELECT extract_ts FROM src_order_items
