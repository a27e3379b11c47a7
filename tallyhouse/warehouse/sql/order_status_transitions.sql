-- Orders by their state in each extract and in the one before.
-- needs: coded_orders
WITH states AS (
    SELECT order_id, extract_ts, coalesce(std_order_status, 'Unknown') AS state FROM coded_orders
), steps AS (
    SELECT extract_ts, lead(extract_ts) OVER (ORDER BY extract_ts) AS next_ts
    FROM (SELECT DISTINCT extract_ts FROM states)
), carried AS (
    SELECT order_id, next_ts AS extract_ts, state FROM states JOIN steps USING (extract_ts)
)
SELECT extract_ts, coalesce(was.state, 'Absent') AS from_status, coalesce(now.state, 'Absent') AS to_status,
       count(*) AS order_count
FROM carried was FULL JOIN states now USING (order_id, extract_ts)
WHERE extract_ts IN (SELECT next_ts FROM steps)
GROUP BY ALL
