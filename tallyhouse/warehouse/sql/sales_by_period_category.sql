-- Sales per category at four levels of time.
-- needs: final_sales
WITH by_period AS (
    SELECT *, unnest([strftime(full_date, '%Y-%m'), year(full_date) || '-Q' || quarter(full_date),
                      year(full_date)::VARCHAR, 'ALL']) AS period_label
    FROM final_sales
)
SELECT period_label, label AS category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(sales_amount)::DECIMAL(28, 2) AS sales_amount
FROM (SELECT *, unnest([category, 'ALL']) AS label FROM by_period)
GROUP BY period_label, label
