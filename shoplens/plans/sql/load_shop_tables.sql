-- Rows loaded per shop table.
SELECT 'visit_action' AS table_name, count(*) AS rows_loaded FROM visit_action
UNION ALL SELECT 'user_profile', count(*) FROM user_profile
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'city_dim', count(*) FROM city_dim
