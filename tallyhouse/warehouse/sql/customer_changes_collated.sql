-- Customer changes under exact and under loose comparison.
WITH texts AS (
    SELECT customer_id, extract_ts,
           [coalesce(first_name, ''), last_name, lower(trim(coalesce(email, ''), ' '))] AS exact,
           [lower(rtrim(text, ' ')) FOR text IN exact] AS loose, ['first_name', 'last_name', 'email'] AS names
    FROM src_customers
), paired AS (
    SELECT *, lag(extract_ts) OVER in_time AS previous_extract_ts, lag(exact) OVER in_time AS was_exact,
           lag(loose) OVER in_time AS was_loose
    FROM texts
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY extract_ts)
)
SELECT customer_id, extract_ts, previous_extract_ts,
       array_to_string([names[n] FOR n IN [1, 2, 3] IF exact[n] <> was_exact[n]], '|') AS exact_columns,
       coalesce(array_to_string([names[n] FOR n IN [1, 2, 3] IF loose[n] <> was_loose[n]], '|'), '')
           AS loose_columns,
       loose = was_loose AS is_cosmetic
FROM paired
WHERE exact <> was_exact
