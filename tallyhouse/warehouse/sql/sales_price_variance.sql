-- Each product's sales against its list price.
-- needs: final_sales
SELECT product_id, price AS list_price, sum(quantity)::BIGINT AS units,
       sum(sales_amount)::DECIMAL(28, 2) AS sales_amount,
       sum(quantity * price::DECIMAL(28, 2))::DECIMAL(28, 2) AS amount_at_list,
       sum(quantity * (unit_price - price)::DECIMAL(28, 2))::DECIMAL(28, 2) AS variance_amount,
       count(*) FILTER (unit_price < price) AS lines_below_list
FROM final_sales
GROUP BY product_id, price
