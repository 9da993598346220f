-- Delivery rows picked up before their order was placed.
WITH placed AS (SELECT order_id, min(order_ts) AS order_ts FROM order_lines GROUP BY order_id)
SELECT d.order_id, d.driver_id, d.pickup_ts, o.order_ts,
       (epoch_us(o.order_ts) - epoch_us(d.pickup_ts)) // 1000000 AS lead_seconds
FROM deliveries d JOIN placed o ON d.order_id = o.order_id
WHERE d.pickup_ts IS NOT NULL AND d.pickup_ts < o.order_ts
