-- Row count of every delivery answer.
SELECT 'items_per_order' AS analysis, count(*) AS n_rows FROM (
SELECT order_id, count(item_id) AS n_items
FROM order_lines
GROUP BY order_id
)
UNION ALL
SELECT 'total_items' AS analysis, count(*) AS n_rows FROM (
SELECT count(item_id) AS n_items FROM order_lines
)
UNION ALL
SELECT 'unique_customers' AS analysis, count(*) AS n_rows FROM (
SELECT count(DISTINCT customer_id) AS n_customers FROM order_lines
)
UNION ALL
SELECT 'successful_orders_per_driver' AS analysis, count(*) AS n_rows FROM (
SELECT driver_id, count(DISTINCT order_id) AS n_orders
FROM deliveries
WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false)
GROUP BY driver_id
)
UNION ALL
SELECT 'successful_orders_per_driver_as_written' AS analysis, count(*) AS n_rows FROM (
SELECT driver_id, count(DISTINCT driver_id) AS n_orders
FROM deliveries
WHERE cancellation IS NOT NULL
  AND lower(rtrim(cancellation)) NOT IN ('cancellation', 'customer cancellation')
GROUP BY driver_id
)
UNION ALL
SELECT 'delivered_items_by_type' AS analysis, count(*) AS n_rows FROM (
SELECT item_id, count(item_id) AS n_items
FROM order_lines
WHERE order_id IN (
    SELECT order_id FROM deliveries
    WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false))
GROUP BY item_id
)
UNION ALL
SELECT 'customer_item_mix' AS analysis, count(*) AS n_rows FROM (
SELECT c.customer_id, c.item_id, c.n_items, m.item_name
FROM (SELECT customer_id, item_id, count(item_id) AS n_items
      FROM order_lines WHERE item_id IS NOT NULL
      GROUP BY customer_id, item_id) c
JOIN menu m ON m.item_id = c.item_id
)
UNION ALL
SELECT 'largest_delivered_orders' AS analysis, count(*) AS n_rows FROM (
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
)
UNION ALL
SELECT 'changes_per_customer' AS analysis, count(*) AS n_rows FROM (
WITH delivered AS (
    SELECT * FROM order_lines
    WHERE order_id IN (
        SELECT order_id FROM deliveries
        WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false))),
flags AS (
    SELECT customer_id,
           coalesce(rtrim(exclusions) NOT IN ('', '0'), false) AS has_exc,
           coalesce(lower(rtrim(extras)) NOT IN ('', '0', 'nan', 'null'), false) AS has_ext
    FROM delivered)
SELECT customer_id,
       CASE WHEN has_exc OR has_ext THEN 'change' ELSE 'no change' END AS change_status,
       count(*) AS n_items
FROM flags
GROUP BY 1, 2
)
UNION ALL
SELECT 'exclusions_and_extras' AS analysis, count(*) AS n_rows FROM (
WITH delivered AS (
    SELECT * FROM order_lines
    WHERE order_id IN (
        SELECT order_id FROM deliveries
        WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false))),
flags AS (
    SELECT coalesce(rtrim(exclusions) NOT IN ('', '0'), false) AS has_exc,
           coalesce(lower(rtrim(extras)) NOT IN ('', '0', 'nan', 'null'), false) AS has_ext
    FROM delivered)
SELECT has_exc AND has_ext AS has_both, count(*) AS n_items
FROM flags
GROUP BY 1
)
UNION ALL
SELECT 'items_by_hour' AS analysis, count(*) AS n_rows FROM (
SELECT concat_ws('', CAST(hour(order_ts) AS VARCHAR), '-', CAST(hour(order_ts) + 1 AS VARCHAR)) AS hour_bracket,
       count(*) AS n_items
FROM order_lines
GROUP BY 1
)
UNION ALL
SELECT 'orders_by_weekday' AS analysis, count(*) AS n_rows FROM (
SELECT dayname(order_ts) AS weekday, count(DISTINCT order_id) AS n_orders, count(item_id) AS n_items
FROM order_lines
GROUP BY 1
)
UNION ALL
SELECT 'avg_pickup_minutes' AS analysis, count(*) AS n_rows FROM (
WITH joined AS (
    SELECT l.order_id, l.customer_id, d.driver_id,
           date_diff('minute', l.order_ts, d.pickup_ts) AS lag,
           CASE WHEN regexp_full_match(trim(replace(lower(d.distance), 'km', '')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(replace(lower(d.distance), 'km', '')) AS DECIMAL(24, 6)) END AS distance_km
    FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
    WHERE d.pickup_ts IS NOT NULL),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY lag ASC NULLS FIRST, customer_id ASC NULLS FIRST, driver_id ASC NULLS FIRST,
                     distance_km ASC NULLS FIRST) AS rn
        FROM joined)
    WHERE rn = 1)
SELECT driver_id, CAST(sum(lag) // count(*) AS BIGINT) AS avg_minutes
FROM kept
GROUP BY driver_id
)
UNION ALL
SELECT 'prep_time_by_order' AS analysis, count(*) AS n_rows FROM (
WITH joined AS (
    SELECT l.order_id, l.item_id, date_diff('minute', l.order_ts, d.pickup_ts) AS lag
    FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
    WHERE d.pickup_ts IS NOT NULL)
SELECT order_id, count(item_id) AS n_items,
       CAST(CASE WHEN count(item_id) > 0 THEN sum(lag) // count(item_id) END AS BIGINT) AS prep_minutes
FROM joined
GROUP BY order_id
)
UNION ALL
SELECT 'avg_distance_per_customer' AS analysis, count(*) AS n_rows FROM (
WITH joined AS (
    SELECT l.order_id, l.customer_id, d.driver_id,
           date_diff('minute', l.order_ts, d.pickup_ts) AS lag,
           CASE WHEN regexp_full_match(trim(replace(lower(d.distance), 'km', '')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(replace(lower(d.distance), 'km', '')) AS DECIMAL(24, 6)) END AS distance_km
    FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
    WHERE d.pickup_ts IS NOT NULL),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY lag ASC NULLS FIRST, customer_id ASC NULLS FIRST, driver_id ASC NULLS FIRST,
                     distance_km ASC NULLS FIRST) AS rn
        FROM joined)
    WHERE rn = 1)
SELECT customer_id, CAST(sum(distance_km) AS DOUBLE) / count(*) AS avg_km
FROM kept
GROUP BY customer_id
)
UNION ALL
SELECT 'duration_unit_position' AS analysis, count(*) AS n_rows FROM (
SELECT duration, CAST(instr(lower(duration), 'm') AS BIGINT) AS unit_pos FROM deliveries
)
UNION ALL
SELECT 'delivery_time_spread' AS analysis, count(*) AS n_rows FROM (
WITH parsed AS (
    SELECT trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS t
    FROM deliveries)
SELECT max(m) - min(m) AS spread_minutes
FROM (SELECT CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS m FROM parsed)
)
UNION ALL
SELECT 'delivery_speed' AS analysis, count(*) AS n_rows FROM (
WITH units AS (SELECT order_id, count(item_id) AS n_items FROM order_lines GROUP BY order_id),
texts AS (
    SELECT order_id, driver_id,
           trim(replace(lower(distance), 'km', '')) AS dist_t,
           trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS dur_t
    FROM deliveries WHERE distance IS NOT NULL),
parsed AS (
    SELECT order_id, driver_id,
           CASE WHEN regexp_full_match(dist_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(dist_t AS DECIMAL(24, 6)) END AS km,
           CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END AS mins
    FROM texts)
SELECT p.order_id, p.driver_id,
       CASE WHEN p.mins <> 0 THEN CAST(p.km AS DOUBLE) / CAST(p.mins AS DOUBLE) END AS km_per_minute,
       u.n_items
FROM parsed p JOIN units u ON p.order_id = u.order_id
)
UNION ALL
SELECT 'driver_success_rate' AS analysis, count(*) AS n_rows FROM (
SELECT driver_id,
       CASE WHEN count(driver_id) > 0
            THEN CAST(count_if(NOT coalesce(contains(lower(cancellation), 'cancel'), false)) AS DOUBLE) / count(driver_id)
       END AS success_rate
FROM deliveries
GROUP BY driver_id
)
