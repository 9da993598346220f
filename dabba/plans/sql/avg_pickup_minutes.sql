-- Truncated mean minute boundaries from order to pickup per driver, one joined row per order.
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
