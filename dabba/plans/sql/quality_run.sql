-- How many rows each data check finds.
SELECT 'orphan_deliveries' AS check_name, count(*) AS n_findings FROM (
    -- Delivery rows whose order has no order lines.
    SELECT order_id, driver_id, pickup_ts, distance, duration, cancellation
    FROM deliveries d
    WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = d.order_id)
)
UNION ALL
SELECT 'orders_without_delivery' AS check_name, count(*) AS n_findings FROM (
    -- Orders with lines but no delivery row.
    SELECT order_id, count(*) AS n_lines, min(order_ts) AS first_order_ts
    FROM order_lines
    WHERE order_id NOT IN (SELECT order_id FROM deliveries)
    GROUP BY order_id
)
UNION ALL
SELECT 'repeated_delivery_records' AS check_name, count(*) AS n_findings FROM (
    -- Orders with several delivery rows, counting distinct versions.
    WITH versions AS (
        SELECT order_id, driver_id, pickup_ts, distance, duration, cancellation, count(*) AS n
        FROM deliveries
        GROUP BY order_id, driver_id, pickup_ts, distance, duration, cancellation)
    SELECT order_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
    FROM versions
    GROUP BY order_id
    HAVING sum(n) >= 2
)
UNION ALL
SELECT 'conflicting_delivery_status' AS check_name, count(*) AS n_findings FROM (
    -- Orders with both cancelled and not-cancelled delivery rows.
    WITH flags AS (
        SELECT order_id, coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false) AS c
        FROM deliveries)
    SELECT order_id, CAST(count_if(c) AS BIGINT) AS n_cancelled, CAST(count_if(NOT c) AS BIGINT) AS n_not_cancelled
    FROM flags
    GROUP BY order_id
    HAVING count_if(c) > 0 AND count_if(NOT c) > 0
)
UNION ALL
SELECT 'pickup_before_order' AS check_name, count(*) AS n_findings FROM (
    -- Delivery rows picked up before their order was placed.
    WITH placed AS (SELECT order_id, min(order_ts) AS order_ts FROM order_lines GROUP BY order_id)
    SELECT d.order_id, d.driver_id, d.pickup_ts, o.order_ts,
           (epoch_us(o.order_ts) - epoch_us(d.pickup_ts)) // 1000000 AS lead_seconds
    FROM deliveries d JOIN placed o ON d.order_id = o.order_id
    WHERE d.pickup_ts IS NOT NULL AND d.pickup_ts < o.order_ts
)
UNION ALL
SELECT 'unknown_menu_items' AS check_name, count(*) AS n_findings FROM (
    -- Ordered item ids missing from the menu.
    SELECT item_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
    FROM order_lines
    WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM menu)
    GROUP BY item_id
)
UNION ALL
SELECT 'unknown_products' AS check_name, count(*) AS n_findings FROM (
    -- Bought product ids missing from the product list.
    SELECT product_id, count(*) AS n_purchases, count(DISTINCT user_id) AS n_users
    FROM purchases
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
    GROUP BY product_id
)
UNION ALL
SELECT 'purchases_before_signup' AS check_name, count(*) AS n_findings FROM (
    -- Purchases dated before the buyer's valid signup date.
    WITH texts AS (SELECT user_id, replace(signed_up_on, ' ', '') AS t FROM app_users),
    users AS (
        SELECT user_id, CAST(try_strptime(t, '%m-%d-%Y') AS DATE) AS signed_up_on
        FROM texts WHERE regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}'))
    SELECT p.user_id, p.sale_date, p.product_id, u.signed_up_on
    FROM purchases p JOIN users u ON p.user_id = u.user_id
    WHERE p.sale_date IS NOT NULL AND u.signed_up_on > p.sale_date
)
