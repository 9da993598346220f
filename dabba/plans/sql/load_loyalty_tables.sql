-- Rows written for each raw loyalty table.
SELECT 'purchases' AS table_name, count(*) AS n_rows FROM purchases
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'point_rules', count(*) FROM point_rules
UNION ALL SELECT 'app_users', count(*) FROM app_users
UNION ALL SELECT 'memberships', count(*) FROM memberships
