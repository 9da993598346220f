-- Units per customer and menu item with the item name as stored.
SELECT c.customer_id, c.item_id, c.n_items, m.item_name
FROM (SELECT customer_id, item_id, count(item_id) AS n_items
      FROM order_lines WHERE item_id IS NOT NULL
      GROUP BY customer_id, item_id) c
JOIN menu m ON m.item_id = c.item_id
