-- One row per order: its lines joined with its delivery record, if there is exactly one.
WITH orders AS (
    SELECT order_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id,
           min(order_ts) AS ordered_at, count(item_id) AS n_items
    FROM order_lines GROUP BY order_id),
records AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS n,
           trim(replace(lower(distance), 'km', '')) AS dist_t,
           trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS dur_t
    FROM (SELECT DISTINCT * FROM deliveries)),
delivered AS (
    SELECT order_id, any_value(n) AS n, min(driver_id) AS driver_id, min(pickup_ts) AS pickup_ts,
           bool_or(coalesce(contains(lower(cancellation), 'cancel'), false)) AS cancelled,
           min(CASE WHEN regexp_full_match(dist_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(dist_t AS DECIMAL(24, 6))::DOUBLE END) AS km,
           min(CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END) AS minutes
    FROM records GROUP BY order_id)
SELECT order_id, customer_id, ordered_at, n_items,
       CASE WHEN n IS NULL THEN 'none' WHEN n > 1 THEN 'conflict' WHEN cancelled THEN 'cancelled' ELSE 'delivered' END AS status,
       CASE WHEN n = 1 THEN driver_id END AS driver_id, CASE WHEN n = 1 THEN pickup_ts END AS pickup_ts,
       CASE WHEN n = 1 THEN km END AS distance_km, CASE WHEN n = 1 THEN minutes END AS duration_minutes
FROM orders LEFT JOIN delivered USING (order_id)
