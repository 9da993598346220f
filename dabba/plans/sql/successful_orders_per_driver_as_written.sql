-- The per-driver count as literally written: NOT IN drops NULL text, and it counts drivers.
SELECT driver_id, count(DISTINCT driver_id) AS n_orders
FROM deliveries
WHERE cancellation IS NOT NULL
  AND lower(rtrim(cancellation)) NOT IN ('cancellation', 'customer cancellation')
GROUP BY driver_id
