-- What each run changed in the months that had ended by the run before it.
-- needs: facts_by_run
WITH steps AS (SELECT run_ts AS extract_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_ts FROM runs)
SELECT extract_ts, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month_start,
       count(*) FILTER (run_ts = previous_ts) AS reported_lines,
       count(*) FILTER (run_ts = extract_ts) AS restated_lines,
       coalesce(sum(sales_amount) FILTER (run_ts = previous_ts), 0) AS reported_amount,
       coalesce(sum(sales_amount) FILTER (run_ts = extract_ts), 0) AS restated_amount,
       restated_amount - reported_amount AS change_amount
FROM steps JOIN facts_by_run ON run_ts BETWEEN previous_ts AND extract_ts
WHERE last_day(month_start) < previous_ts::DATE
GROUP BY 1, 2
HAVING change_amount <> 0 OR reported_lines <> restated_lines
