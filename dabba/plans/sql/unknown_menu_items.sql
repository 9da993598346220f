-- Ordered item ids missing from the menu.
SELECT item_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM order_lines
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM menu)
GROUP BY item_id
