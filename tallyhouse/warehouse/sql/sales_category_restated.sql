-- Yearly sales by a product's category then and now.
-- needs: final_sales
SELECT year(full_date)::INTEGER AS calendar_year, s.category AS category_then, p.category AS category_now,
       count(DISTINCT product_id) AS product_count, count(*) AS line_count,
       sum(sales_amount)::DECIMAL(28, 2) AS sales_amount
FROM final_sales s JOIN dim_product_load p USING (product_id)
WHERE is_current
GROUP BY ALL
