-- Delivered units per item.
SELECT item_id, count(item_id) AS n_items
FROM order_lines
WHERE order_id IN (
    SELECT order_id FROM deliveries
    WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false))
GROUP BY item_id
