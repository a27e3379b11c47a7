-- The final facts with their day, customer version and product version.
-- needs: fact_sales_load, dim_customer_load, dim_product_load
SELECT f.*, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date, first_name, last_name, email,
       product_name, category, price
FROM fact_sales_load f JOIN dim_customer_load USING (customer_key) JOIN dim_product_load USING (product_key)
