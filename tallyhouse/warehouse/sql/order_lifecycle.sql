-- One row per order, with the extracts in which it reached each status.
-- needs: coded_orders
SELECT order_id, customer_id, order_date, std_order_status, min(extract_ts) OVER whole AS first_seen_ts,
       extract_ts AS last_seen_ts,
       min(extract_ts) FILTER (std_order_status = 'Pending') OVER whole AS pending_ts,
       min(extract_ts) FILTER (std_order_status = 'Completed') OVER whole AS completed_ts,
       min(extract_ts) FILTER (std_order_status = 'Cancelled') OVER whole AS cancelled_ts,
       (std_order_status = 'Cancelled' AND completed_ts IS NOT NULL) IS TRUE AS is_returned,
       extract_ts < max(extract_ts) OVER () AS is_gone, order_date > extract_ts AS is_future_dated,
       if(std_order_status = 'Pending' AND NOT is_gone AND NOT is_future_dated,
          extract_ts::DATE - order_date::DATE, NULL) AS days_pending
FROM coded_orders
WINDOW whole AS (PARTITION BY order_id)
QUALIFY extract_ts = max(extract_ts) OVER whole
