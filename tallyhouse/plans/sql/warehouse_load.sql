-- The final facts with the dimension rows that they point to.
-- needs: final_sales
SELECT order_item_id, order_id, full_date, customer_id, first_name, last_name, email, product_id,
       product_name, category, price, quantity, unit_price, sales_amount
FROM final_sales
