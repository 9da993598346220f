-- Rows written for each raw delivery table.
SELECT 'order_lines' AS table_name, count(*) AS n_rows FROM order_lines
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'menu', count(*) FROM menu
UNION ALL SELECT 'recipes', count(*) FROM recipes
UNION ALL SELECT 'ingredients', count(*) FROM ingredients
UNION ALL SELECT 'drivers', count(*) FROM drivers
