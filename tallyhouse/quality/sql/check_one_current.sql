-- The inherited customers without exactly one current version.
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
       if(current_versions > 1, 'MULTIPLE_CURRENT', 'NO_CURRENT') AS problem
FROM legacy_dim_customer
GROUP BY customer_id
HAVING current_versions <> 1
