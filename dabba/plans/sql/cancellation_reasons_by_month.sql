-- Cancelled deliveries per month of ordering and family of reasons.
WITH placed AS (SELECT order_id, min(order_ts) AS placed FROM order_lines GROUP BY order_id)
SELECT CAST(year(placed) AS INTEGER) AS year, CAST(month(placed) AS INTEGER) AS month,
       CASE WHEN cancellation ILIKE '%customer%' THEN 'customer'
            WHEN cancellation ILIKE '%shop%' OR cancellation ILIKE '%restaurant%' THEN 'shop'
            WHEN cancellation ILIKE '%rider%' OR cancellation ILIKE '%driver%' THEN 'rider'
            ELSE 'other' END AS reason,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM deliveries LEFT JOIN placed USING (order_id)
WHERE cancellation ILIKE '%cancel%'
GROUP BY ALL
