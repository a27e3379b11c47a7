-- The customers reachable from each other through shared emails.
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM src_customers
    WHERE contains(email, '@') AND lower(trim(email, ' ')) <> 'nobody@unknown.invalid'
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b FROM addresses
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT customer_id, customer_id AS origin FROM src_customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
