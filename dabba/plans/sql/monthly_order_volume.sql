-- Orders, units, delivered and cancelled orders per calendar month of ordering.
WITH flags AS (
    SELECT order_id, coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false) AS c
    FROM deliveries),
status AS (SELECT order_id, bool_or(NOT c) AS ok, bool_or(c) AS cancel FROM flags GROUP BY order_id)
SELECT CAST(year(l.order_ts) AS INTEGER) AS year, CAST(month(l.order_ts) AS INTEGER) AS month,
       count(DISTINCT l.order_id) AS n_orders, count(l.item_id) AS n_items,
       count(DISTINCT CASE WHEN s.ok THEN l.order_id END) AS n_delivered,
       count(DISTINCT CASE WHEN s.cancel THEN l.order_id END) AS n_cancelled
FROM order_lines l LEFT JOIN status s ON l.order_id = s.order_id
GROUP BY 1, 2
