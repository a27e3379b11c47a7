-- Each customer's completed sales under their current name.
-- needs: final_sales, stage_orders
WITH completed AS (
    SELECT * FROM final_sales
    WHERE order_id IN (SELECT order_id FROM stage_orders WHERE std_order_status = 'Completed')
)
SELECT customer_id, c.last_name, c.email, count(DISTINCT order_id) AS order_count,
       count(DISTINCT s.customer_key) AS versions_used,
       coalesce(sum(sales_amount), 0)::DECIMAL(28, 2) AS sales_amount,
       min(full_date) AS first_sale_date, max(full_date) AS last_sale_date
FROM dim_customer_load c LEFT JOIN completed s USING (customer_id)
WHERE is_current
GROUP BY ALL
