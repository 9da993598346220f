-- Distinct orders and units per weekday name.
SELECT dayname(order_ts) AS weekday, count(DISTINCT order_id) AS n_orders, count(item_id) AS n_items
FROM order_lines
GROUP BY 1
