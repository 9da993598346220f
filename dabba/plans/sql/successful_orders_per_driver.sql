-- Distinct non-cancelled orders per driver.
SELECT driver_id, count(DISTINCT order_id) AS n_orders
FROM deliveries
WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false)
GROUP BY driver_id
