-- The inherited customer versions, each ending where the next one starts.
WITH followed AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_key) AS next_from
    FROM legacy_dim_customer
)
SELECT * EXCLUDE (next_from) REPLACE (next_from AS effective_to, next_from IS NULL AS is_current),
       f.effective_to IS DISTINCT FROM next_from OR f.is_current <> (next_from IS NULL) AS is_repaired
FROM followed f
