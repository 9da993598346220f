-- Distinct orders and units per one-hour window of order time.
SELECT date_trunc('hour', order_ts) AS window_start, count(DISTINCT order_id) AS n_orders, count(item_id) AS n_items
FROM order_lines
WHERE order_ts IS NOT NULL
GROUP BY 1
