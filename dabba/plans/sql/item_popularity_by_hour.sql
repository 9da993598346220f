-- Units of each menu item per hour-of-day bracket.
SELECT l.item_id, m.item_name,
       concat_ws('', CAST(hour(l.order_ts) AS VARCHAR), '-', CAST(hour(l.order_ts) + 1 AS VARCHAR)) AS hour_bracket,
       count(*) AS n_items
FROM order_lines l JOIN menu m ON l.item_id = m.item_id
GROUP BY l.item_id, m.item_name, 3
