-- Each current order with the inherited customer versions in force at its time.
SELECT order_id, o.customer_id, order_date, customer_key, last_name, email,
       count(customer_key) OVER (PARTITION BY order_id) AS match_count
FROM src_orders o
LEFT JOIN legacy_dim_customer d
    ON d.customer_id = o.customer_id
   AND effective_from <= order_date AND order_date < coalesce(effective_to, 'infinity')
WHERE extract_ts = (SELECT max(extract_ts) FROM src_orders)
