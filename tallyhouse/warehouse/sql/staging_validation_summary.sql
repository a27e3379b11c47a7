-- The rows that break each staging rule, per extract.
-- needs: customer_first_order, coded_products, coded_orders
WITH placed AS (
    SELECT * FROM coded_orders JOIN src_customers USING (customer_id, extract_ts)
), outcomes AS (
    SELECT extract_ts, 'EMAIL_MISSING' AS rule_code, email IS NULL AS fails FROM src_customers
    UNION ALL SELECT extract_ts, 'CREATED_AFTER_FIRST_ORDER', created_after_first_order
    FROM customer_first_order
    UNION ALL SELECT extract_ts, 'UNKNOWN_CATEGORY', std_category IS NULL FROM coded_products
    UNION ALL SELECT extract_ts, 'UNKNOWN_STATUS', std_order_status IS NULL FROM placed
    UNION ALL SELECT extract_ts, 'ORDER_BEFORE_CUSTOMER', order_date < created_date FROM placed
    UNION ALL SELECT extract_ts, 'BAD_QUANTITY', quantity <= 0 FROM src_order_items
    UNION ALL SELECT extract_ts, 'BAD_UNIT_PRICE', unit_price <= 0 FROM src_order_items
)
SELECT extract_ts, rule_code, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
       failed_rows / checked_rows AS failed_share
FROM outcomes
GROUP BY extract_ts, rule_code
HAVING failed_rows > 0
