-- Text columns against their declared lengths.
WITH measured (table_name, column_name, max_allowed, lengths) AS (
    SELECT 'src_customers', 'first_name', 100, list(len(first_name)) FROM src_customers
    UNION ALL SELECT 'src_customers', 'last_name', 100, list(len(last_name)) FROM src_customers
    UNION ALL SELECT 'src_customers', 'email', 255, list(len(email)) FROM src_customers
    UNION ALL SELECT 'legacy_dim_customer', 'first_name', 100, list(len(first_name)) FROM legacy_dim_customer
    UNION ALL SELECT 'legacy_dim_customer', 'last_name', 100, list(len(last_name)) FROM legacy_dim_customer
    UNION ALL SELECT 'legacy_dim_customer', 'email', 255, list(len(email)) FROM legacy_dim_customer
    UNION ALL SELECT 'src_products', 'product_name', 255, list(len(product_name)) FROM src_products
    UNION ALL SELECT 'src_products', 'category', 100, list(len(category)) FROM src_products
    UNION ALL SELECT 'legacy_dim_product', 'product_name', 255, list(len(product_name)) FROM legacy_dim_product
    UNION ALL SELECT 'legacy_dim_product', 'category', 100, list(len(category)) FROM legacy_dim_product
    UNION ALL SELECT 'src_orders', 'order_status', 100, list(len(order_status)) FROM src_orders
)
SELECT table_name, column_name, max_allowed, list_max(lengths)::INTEGER AS longest,
       coalesce(len([n FOR n IN lengths IF n > max_allowed]), 0) AS too_long_rows, too_long_rows = 0 AS passed
FROM measured
