-- Delivery rows whose order has no order lines.
SELECT order_id, driver_id, pickup_ts, distance, duration, cancellation
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = d.order_id)
