-- Each extract of order lines against the one before.
WITH steps AS (
    SELECT extract_ts, lead(extract_ts) OVER (ORDER BY extract_ts) AS next_ts
    FROM (SELECT DISTINCT extract_ts FROM src_order_items)
), carried AS (
    SELECT i.* REPLACE (next_ts AS extract_ts)
    FROM src_order_items i JOIN steps ON steps.extract_ts = i.extract_ts AND next_ts IS NOT NULL
), compared AS (
    SELECT order_item_id, extract_ts,
           CASE WHEN was.order_id IS NULL THEN 'INSERT' WHEN now.order_id IS NULL THEN 'DELETE'
                ELSE 'UPDATE' END AS change_type,
           concat_ws('|', if(was.order_id <> now.order_id, 'order_id', NULL),
                     if(was.product_id <> now.product_id, 'product_id', NULL),
                     if(was.quantity <> now.quantity, 'quantity', NULL),
                     if(was.unit_price <> now.unit_price, 'unit_price', NULL)) AS changed_columns,
           coalesce(now.order_id, was.order_id) AS order_id,
           coalesce(now.product_id, was.product_id) AS product_id,
           coalesce(now.quantity, was.quantity) AS quantity,
           coalesce(now.unit_price, was.unit_price) AS unit_price
    FROM carried was FULL JOIN src_order_items now USING (order_item_id, extract_ts)
)
SELECT * FROM compared WHERE change_type <> 'UPDATE' OR changed_columns <> ''
