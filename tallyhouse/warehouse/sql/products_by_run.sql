-- The product staging table as it stands after each run.
-- needs: runs, coded_products
WITH checked AS (
    SELECT *, if(std_category IS NULL, 'Unknown Product Category', '') AS faults FROM coded_products
), changed AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, (product_name, category, price, creation_date)::VARCHAR AS content
          FROM checked)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY extract_ts)
)
SELECT * EXCLUDE (extract_ts, faults), extract_ts AS staged_date, faults = '' AS is_valid,
       nullif(faults, '') AS validation_message
FROM runs JOIN changed ON extract_ts <= run_ts
QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY run_ts, product_id)
