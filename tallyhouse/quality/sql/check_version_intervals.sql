-- The faults in the intervals of the inherited customer history.
WITH followed AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_key)
        AS next_from
    FROM legacy_dim_customer
)
SELECT customer_key, problem, customer_id, effective_from, effective_to, next_from
FROM (
    SELECT *, 'INVERTED' AS problem FROM followed WHERE effective_to < effective_from
    UNION ALL SELECT *, 'FLAG' FROM followed WHERE is_current <> (effective_to IS NULL)
    UNION ALL SELECT *, 'OVERLAP' FROM followed WHERE coalesce(effective_to, 'infinity') > next_from
    UNION ALL SELECT *, 'GAP' FROM followed WHERE effective_to < next_from
)
