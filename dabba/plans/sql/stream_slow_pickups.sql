-- Delivery rows picked up more than sixty minute boundaries after the order's earliest line.
WITH placed AS (SELECT order_id, min(order_ts) AS order_ts FROM order_lines GROUP BY order_id)
SELECT d.order_id, d.driver_id, d.pickup_ts, date_diff('minute', o.order_ts, d.pickup_ts) AS lag_minutes
FROM deliveries d JOIN placed o ON d.order_id = o.order_id
WHERE d.pickup_ts IS NOT NULL AND o.order_ts IS NOT NULL AND date_diff('minute', o.order_ts, d.pickup_ts) > 60
