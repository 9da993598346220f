-- Row and NULL counts of every column of every table.
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_id) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'item_id' AS column_name, count(*) AS n_rows, count(*) - count(item_id) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'exclusions' AS column_name, count(*) AS n_rows, count(*) - count(exclusions) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'extras' AS column_name, count(*) AS n_rows, count(*) - count(extras) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_ts' AS column_name, count(*) AS n_rows, count(*) - count(order_ts) AS n_null FROM order_lines
UNION ALL
SELECT 'deliveries' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'driver_id' AS column_name, count(*) AS n_rows, count(*) - count(driver_id) AS n_null FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'pickup_ts' AS column_name, count(*) AS n_rows, count(*) - count(pickup_ts) AS n_null FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'distance' AS column_name, count(*) AS n_rows, count(*) - count(distance) AS n_null FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'duration' AS column_name, count(*) AS n_rows, count(*) - count(duration) AS n_null FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'cancellation' AS column_name, count(*) AS n_rows, count(*) - count(cancellation) AS n_null FROM deliveries
UNION ALL
SELECT 'menu' AS table_name, 'item_id' AS column_name, count(*) AS n_rows, count(*) - count(item_id) AS n_null FROM menu
UNION ALL
SELECT 'menu' AS table_name, 'item_name' AS column_name, count(*) AS n_rows, count(*) - count(item_name) AS n_null FROM menu
UNION ALL
SELECT 'recipes' AS table_name, 'item_id' AS column_name, count(*) AS n_rows, count(*) - count(item_id) AS n_null FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'ingredient_ids' AS column_name, count(*) AS n_rows, count(*) - count(ingredient_ids) AS n_null FROM recipes
UNION ALL
SELECT 'ingredients' AS table_name, 'ingredient_id' AS column_name, count(*) AS n_rows, count(*) - count(ingredient_id) AS n_null FROM ingredients
UNION ALL
SELECT 'ingredients' AS table_name, 'ingredient_name' AS column_name, count(*) AS n_rows, count(*) - count(ingredient_name) AS n_null FROM ingredients
UNION ALL
SELECT 'drivers' AS table_name, 'driver_id' AS column_name, count(*) AS n_rows, count(*) - count(driver_id) AS n_null FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'registered_on' AS column_name, count(*) AS n_rows, count(*) - count(registered_on) AS n_null FROM drivers
UNION ALL
SELECT 'purchases' AS table_name, 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_null FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'sale_date' AS column_name, count(*) AS n_rows, count(*) - count(sale_date) AS n_null FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) - count(product_id) AS n_null FROM purchases
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) - count(product_id) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS n_rows, count(*) - count(product_name) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS n_rows, count(*) - count(price) AS n_null FROM products
UNION ALL
SELECT 'point_rules' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) - count(product_id) AS n_null FROM point_rules
UNION ALL
SELECT 'point_rules' AS table_name, 'spend_per_point' AS column_name, count(*) AS n_rows, count(*) - count(spend_per_point) AS n_null FROM point_rules
UNION ALL
SELECT 'app_users' AS table_name, 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_null FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'signed_up_on' AS column_name, count(*) AS n_rows, count(*) - count(signed_up_on) AS n_null FROM app_users
UNION ALL
SELECT 'memberships' AS table_name, 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_null FROM memberships
UNION ALL
SELECT 'memberships' AS table_name, 'member_since' AS column_name, count(*) AS n_rows, count(*) - count(member_since) AS n_null FROM memberships
