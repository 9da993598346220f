-- Orders with lines but no delivery row.
SELECT order_id, count(*) AS n_lines, min(order_ts) AS first_order_ts
FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM deliveries)
GROUP BY order_id
