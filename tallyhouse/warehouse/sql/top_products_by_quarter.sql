-- The ten best-selling products of each quarter and category.
-- needs: final_sales
WITH sold AS (
    SELECT year(full_date)::INTEGER AS calendar_year, quarter(full_date)::INTEGER AS calendar_quarter,
           category, product_id, sum(quantity)::BIGINT AS units,
           sum(sales_amount)::DECIMAL(28, 2) AS sales_amount
    FROM final_sales
    GROUP BY ALL
)
SELECT calendar_year, calendar_quarter, sold.category,
       (row_number() OVER (PARTITION BY calendar_year, calendar_quarter, sold.category
                           ORDER BY sales_amount DESC, product_id))::INTEGER AS sales_rank,
       product_id, product_name, units, sales_amount
FROM sold JOIN dim_product_load USING (product_id)
WHERE is_current
QUALIFY sales_rank <= 10
