-- Units (lines with an item) per order, cancelled orders included.
SELECT order_id, count(item_id) AS n_items
FROM order_lines
GROUP BY order_id
