-- The default calendar, extended to cover all order dates.
WITH ranges AS (
    SELECT 1 AS load_no, DATE '2024-01-01' AS first_day, DATE '2026-12-31' AS last_day
    UNION ALL
    SELECT 2, min(order_date)::DATE, max(order_date)::DATE FROM src_orders
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date, year(full_date)::INTEGER AS calendar_year,
       month(full_date)::INTEGER AS calendar_month, monthname(full_date) AS month_name,
       quarter(full_date)::INTEGER AS calendar_quarter, min(load_no) AS load_no
FROM (SELECT load_no, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS full_date
      FROM ranges)
GROUP BY full_date
