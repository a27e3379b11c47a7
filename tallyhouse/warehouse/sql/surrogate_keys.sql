-- Dense keys for order lines, by first extract and id.
SELECT order_item_id, row_number() OVER (ORDER BY min(extract_ts), order_item_id) AS surrogate_key,
       min(extract_ts) AS first_extract_ts
FROM src_order_items
GROUP BY order_item_id
