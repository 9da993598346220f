-- Delivered orders with the most units, ties kept.
WITH per_order AS (
    SELECT order_id, count(item_id) AS n_items
    FROM order_lines
    WHERE order_id IN (
        SELECT order_id FROM deliveries
        WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false))
    GROUP BY order_id)
SELECT order_id, n_items, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, rank() OVER (ORDER BY n_items DESC) AS rnk FROM per_order)
WHERE rnk = 1
