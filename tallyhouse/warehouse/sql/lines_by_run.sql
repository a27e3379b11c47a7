-- Every staged line in each run, with the versions it matches and the first obstacle to its fact.
-- needs: items_by_run, orders_by_run, customer_versions_by_run, product_versions_by_run
SELECT i.run_ts, order_item_id, i.order_id, customer_key, c.customer_id, c.version_no AS customer_version_no,
       product_key, i.product_id, p.version_no AS product_version_no,
       strftime(order_date, '%Y%m%d')::INTEGER AS date_key, quantity, unit_price,
       CASE WHEN NOT i.is_valid THEN 'INVALID_ITEM' WHEN o.order_id IS NULL THEN 'NO_ORDER'
            WHEN NOT o.is_valid THEN 'INVALID_ORDER'
            WHEN year(order_date) NOT BETWEEN 2024 AND 2026 THEN 'NO_DATE'
            WHEN customer_key IS NULL THEN 'NO_CUSTOMER_VERSION'
            WHEN product_key IS NULL THEN 'NO_PRODUCT_VERSION' END AS obstacle
FROM items_by_run i
LEFT JOIN orders_by_run o ON o.run_ts = i.run_ts AND o.order_id = i.order_id
LEFT JOIN customer_versions_by_run c
    ON c.run_ts = i.run_ts AND c.customer_id = o.customer_id
   AND c.effective_from <= order_date AND order_date < coalesce(c.effective_to, 'infinity')
LEFT JOIN product_versions_by_run p
    ON p.run_ts = i.run_ts AND p.product_id = i.product_id
   AND p.effective_from <= order_date AND order_date < coalesce(p.effective_to, 'infinity')
