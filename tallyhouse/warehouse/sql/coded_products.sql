-- Source products with their standard category.
SELECT *, CASE lower(trim(category, ' '))
              WHEN 'tech' THEN 'Technology' WHEN 'clothing' THEN 'Clothing'
              WHEN 'appliance' THEN 'Appliance' END AS std_category
FROM src_products
