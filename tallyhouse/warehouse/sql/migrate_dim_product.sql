-- The flat product dimension as first versions.
SELECT *, creation_date AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current
FROM legacy_dim_product
