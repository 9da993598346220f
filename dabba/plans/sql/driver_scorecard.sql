-- One line per registered driver: rows, successful orders, success rate and pickup minutes.
WITH per_driver AS (
    SELECT driver_id, count(*) AS n_rows,
           count(DISTINCT CASE WHEN NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false)
                               THEN order_id END) AS n_orders,
           CAST(count_if(NOT coalesce(contains(lower(cancellation), 'cancel'), false)) AS DOUBLE) / count(*) AS success_rate
    FROM deliveries WHERE driver_id IS NOT NULL GROUP BY driver_id),
joined AS (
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
    WHERE rn = 1),
minutes AS (SELECT driver_id, CAST(sum(lag) // count(*) AS BIGINT) AS avg_minutes FROM kept GROUP BY driver_id)
SELECT r.driver_id, r.registered_on,
       CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(p.n_orders, 0) AS BIGINT) AS n_orders,
       p.success_rate, m.avg_minutes
FROM drivers r
LEFT JOIN per_driver p ON r.driver_id = p.driver_id
LEFT JOIN minutes m ON r.driver_id = m.driver_id
